"""Sampling documents so that sources, languages and topics get their target shares of tokens.

Each target fixes only one margin of the table of tokens by source, language
and topic. Iterative proportional fitting scales that table to one margin after
the other until all hold. The ratio of fitted to present tokens then gives the
probability with which a cell's documents are drawn. A budget sets how many
tokens are drawn in all. Cells that it would draw more than once are taken
whole, and the others give the rest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.llm.topics import TopicModel, learn_topics
from eventsmith.operators.lookups import sized_broadcast
from eventsmith.tables import load, new_output_path, shared_dir

MARGINS = ("source", "lang", "topic")
BYTES_PER_TOKEN = 4
#: Part of the corpus's tokens that a mixture draws.
KEEP = 0.5
#: Tables of up to this many cells are raked on the driver, larger ones as Spark jobs.
LOCAL_CELLS = 200_000
#: Raking ends with a round that moves less than this part of the drawn tokens.
TOLERANCE = 1e-9
ROUNDS = 1000


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as one for every four bytes begun; 0 for null."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def rake(table: np.ndarray, targets: list[np.ndarray], ceiling: np.ndarray | None = None) -> np.ndarray:
    """Scale ``table`` until its share along each axis is that axis's target, with no cell above ``ceiling``.

    What a value cannot give of its target is spread over the others. Empty cells
    stay empty; if they or the ceiling rule out some target, the last margins win.
    """
    if ceiling is None:
        ceiling = np.where(table > 0, np.inf, 0.0)
    fitted = np.minimum(table / table.sum(), ceiling)
    others = [tuple(a for a in range(table.ndim) if a != axis) for axis in range(table.ndim)]
    wanted = [_within(target, ceiling.sum(axis=other)) for target, other in zip(targets, others)]
    for _ in range(ROUNDS):
        before = fitted
        for want, other in zip(wanted, others):
            now = fitted.sum(axis=other)
            # Only cells below the ceiling can give more.
            held = np.where(fitted < ceiling, 0.0, fitted).sum(axis=other)
            held[(want <= now) | (held >= now)] = 0.0
            factor = np.divide(want - held, now - held, out=np.zeros_like(now), where=now > held)
            fitted = np.minimum(fitted * np.expand_dims(factor, other), ceiling)
        if np.abs(fitted - before).sum() < TOLERANCE:
            break
    return fitted


def _within(weights: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares of 1 in proportion to ``weights``, but none above ``most``."""
    scale = 0.0
    while True:
        full = weights * scale >= most
        left = weights[~full].sum()
        if left <= 0 or (1 - most[full].sum()) / left <= scale * (1 + 1e-9):
            return np.minimum(weights * scale, most)
        scale = (1 - most[full].sum()) / left


def target_weights(cells: DataFrame, margin: str, targets: dict[str, float] | None, power: float) -> DataFrame:
    """Each ``value`` of a margin with the tokens it ``has`` and the ``weight`` of its target.

    Without ``targets`` the weight is a power of the tokens; below 1 it lifts the
    rare values, each by itself. With them, null stands for all values not named.
    """
    values = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("has"))
    if targets is None:
        return values.withColumn("weight", F.col("has") ** power)
    named = cells.sparkSession.createDataFrame([(v, float(share)) for v, share in targets.items()], "value string, weight double")
    return values.join(named, "value", "left").fillna(max(0.0, 1 - sum(targets.values())), "weight")


def sampling_rates(cells: DataFrame, weights: dict[str, DataFrame], keep: float) -> DataFrame:
    """The margins of each cell and its ``rate``; together they draw the part ``keep`` of all tokens."""
    weights = {margin: weights[margin].checkpoint() for margin in MARGINS}
    if math.prod(weights[margin].count() for margin in MARGINS) > LOCAL_CELLS:
        return _rates_in_rounds(cells, weights, keep)
    margins = [weights[margin].collect() for margin in MARGINS]
    places = [{row.value: i for i, row in enumerate(rows)} for rows in margins]
    found = [(tuple(own[row[m]] for own, m in zip(places, MARGINS)), row) for row in cells.collect()]
    rates = []
    if found:
        table = np.zeros([len(own) for own in places])
        for at, row in found:
            table[at] = row.tokens
        ceiling = table / (keep * table.sum())
        fitted = rake(table, [np.array([row.weight for row in rows]) for rows in margins], ceiling=ceiling)
        rates = [(*[row[m] for m in MARGINS], float(fitted[at] / ceiling[at])) for at, row in found]
    return cells.sparkSession.createDataFrame(rates, "source string, lang string, topic string, rate double")


def _rates_in_rounds(cells: DataFrame, weights: dict[str, DataFrame], keep: float) -> DataFrame:
    """What ``rake`` does, for any number of cells.

    Each step is written and read again: the size that Spark expects of joined
    tables multiplies from step to step otherwise, until planning fails.
    """
    budget = keep * cells.agg(F.sum("tokens")).first()[0]
    wanted = {margin: _stored(_wanted(weights[margin], budget)) for margin in MARGINS}
    cells = cells.withColumn("rate", F.lit(float(keep)))
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("rate"))
        for margin in MARGINS:
            cells = _stored(_scaled(cells, margin, wanted[margin]))
        if cells.agg(F.sum(F.col("tokens") * F.abs(F.col("rate") - F.col("before")))).first()[0] < TOLERANCE * budget:
            break
    return cells.select(*MARGINS, "rate")


def _stored(rows: DataFrame) -> DataFrame:
    path = new_output_path(rows.sparkSession, "mixture")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _wanted(weights: DataFrame, budget: float) -> DataFrame:
    """The tokens ``wanted`` of each value: in proportion to its weight, but never more than it has."""
    scale = 0.0
    while True:
        full = F.col("weight") * scale >= F.col("has")
        given, left = weights.agg(F.sum(F.when(full, F.col("has")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if left <= 0 or (budget - given) / left <= scale * (1 + 1e-9):
            return weights.select("value", F.least(F.col("weight") * scale, "has").alias("wanted"))
        scale = (budget - given) / left


def _scaled(cells: DataFrame, margin: str, wanted: DataFrame) -> DataFrame:
    """``cells`` with the rates of each value of ``margin`` scaled to what is wanted of it, up to 1."""
    given = F.col("tokens") * F.col("rate")
    sums = cells.groupBy(F.col(margin).alias("at")).agg(
        F.sum(given).alias("now"), F.sum(F.when(F.col("rate") < 1, 0.0).otherwise(given)).alias("whole")
    )
    # Only cells below 1 can give more.
    held = F.when((F.col("wanted") <= F.col("now")) | (F.col("whole") >= F.col("now")), 0.0).otherwise(F.col("whole"))
    factor = F.coalesce(F.try_divide(F.col("wanted") - held, F.col("now") - held), F.lit(0.0))
    factors = sums.join(wanted, F.col("at").eqNullSafe(F.col("value"))).select("at", factor.alias("factor"))
    scaled = cells.join(factors, F.col(margin).eqNullSafe(F.col("at")))
    return scaled.select(*MARGINS, "tokens", F.least(F.col("rate") * F.col("factor"), F.lit(1.0)).alias("rate"), "before")


def drawing_probabilities(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.7,
    seed: int = 1,
    keep: float = KEEP,
    topics: TopicModel | None = None,
) -> DataFrame:
    """Each document with the probability that brings the corpus to its targets, and whether it is drawn.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``targets`` maps
    ``source``, ``lang`` and ``topic`` to the share of tokens of each value; nulls and
    values not named there share the rest. To name topics in them, learn ``topics`` first
    with ``learn_topics``; otherwise they are learned from ``docs``. Without targets, shares follow the
    corpus to the ``power``, each value and null by itself. The part ``keep`` of all tokens is drawn; a value too rare
    for its share of that is taken whole. Returns the row as a struct ``row`` beside ``source``,
    ``lang``, ``topic``, ``tokens``, ``probability`` and ``drawn``. Empty texts hold no
    tokens, so no target speaks against them: they get the rate of their cell, or 1.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.struct("*").alias("row"), "source", "lang", "text", token_estimate(docs["text"]).alias("tokens"))
    if topics is None:
        topics = learn_topics(docs)
    marked = topics.assign(marked) if topics else marked.drop("text").withColumn("topic", F.lit(None).cast("string"))
    # Both the cells and the result need the topics; finding them costs far more than storing the rows.
    marked = _stored(marked)
    keys = {m: F.when(F.col(m).isin(list(targets[m])), F.col(m)) if targets else F.col(m) for m in MARGINS}
    cells = marked.groupBy(*[key.alias(m) for m, key in keys.items()]).agg(F.sum("tokens").alias("tokens"))
    cells = cells.where("tokens > 0").checkpoint()
    weights = {m: target_weights(cells, m, targets[m] if targets else None, power) for m in MARGINS}
    rates = sampling_rates(cells, weights, keep).select(*[F.col(m).alias(f"{m}_key") for m in MARGINS], "rate")
    same_cell = [key.eqNullSafe(F.col(f"{m}_key")) for m, key in keys.items()]
    marked = marked.join(sized_broadcast(rates), same_cell, "left")
    # The top 53 bits of a hash as a number in [0, 1).
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) / F.lit(float(1 << 53))
    probability = F.coalesce("rate", F.lit(1.0))
    return marked.select("row", *MARGINS, "tokens", probability.alias("probability"), (chance < probability).alias("drawn"))


def mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.7,
    seed: int = 1,
    keep: float = KEEP,
    topics: TopicModel | None = None,
) -> DataFrame:
    """The drawn documents, with their own columns; see ``drawing_probabilities``."""
    return drawing_probabilities(docs, targets, power, seed, keep, topics).where("drawn").select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its cell, tokens, probability and whether it is drawn into the mixture."""
    drawn = drawing_probabilities(load(spark, root, "documents"))
    return drawn.select(F.col("row.doc_id").alias("doc_id"), *MARGINS, "tokens", "probability", "drawn")
