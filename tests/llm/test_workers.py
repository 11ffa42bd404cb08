"""All jobs run in a session whose Python workers do not have this package on their path."""

import os
import subprocess
import sys

JOBS = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from eventsmith.llm import chat, languages, main_text, near_duplicates, packing, quality, repeated_passages, token_alignment, token_counts

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-")).getOrCreate())
docs = spark.createDataFrame([(1, "some words " * 60, "en"), (2, "other words " * 60, "en")], "doc_id long, text string, lang string")
folder = sys.argv[2]
vocabulary = [folder + "/" + name for name in (token_alignment.FIRST, token_alignment.SECOND)]
found = [
    docs.select(quality.quality_report(docs.text)),
    docs.select(token_counts.token_counts(docs.text, token_counts.read_pieces(folder + "/" + token_counts.VOCABULARY))),
    docs.select(languages.guess_languages(docs.text, *languages.learn_languages(docs))),
    docs.select(main_text.main_text(docs.text, None)),
    docs.select(token_alignment.aligned_tokens(docs.text, *vocabulary)),
    packing.pack_documents(docs, folder + "/" + packing.VOCABULARY),
    near_duplicates.near_duplicate_groups(docs),
    repeated_passages.cut_repeated_passages(docs),
    chat.read_conversations(chat.format_conversations(docs.selectExpr("doc_id AS conv_id", "1 AS turn", "'user' AS role", "text"))),
]
print("rows:", [df.count() for df in found])
"""


def test_package_is_sent_to_workers(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", JOBS, root, os.environ["TOKENIZER_DIR"]], cwd=tmp_path, env=environment, capture_output=True, text=True
    )
    assert "rows: [2, 2, 2, 2, 2, 10, 2, 2, 2]" in done.stdout, done.stderr[-3000:]
