"""Spark jobs that turn raw web-analytics and mobile-network feeds into analysis-ready tables.

Subpackages: ``functions`` (column functions), ``operators`` (DataFrame
steps), ``sources`` (whole-file readers), ``streaming`` (Structured
Streaming jobs), ``sinks`` (writers) and ``plans`` (complete jobs over a
folder of tables).
"""
