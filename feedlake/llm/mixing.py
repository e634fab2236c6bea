"""Mixing sources to target weights by Poisson replication.

A source that should make up a share ``w`` of a mixture of the corpus' size,
but makes up a share ``s`` of the corpus, has a mean repetition rate of
``w / s``. Each document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a number that a
seeded hash of the document gives: the draw needs no state, every run repeats
it, and documents of a source are treated alike. All copies are then shuffled
together, each to a random place of its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import free_name, map_batches
from feedlake.workspace import materialize

# Places at which a source's distribution is computed, at most about, and copies that one row is turned into at a time.
POINTS = 3_000
STRETCH = 10_000


def poisson_cdf(mean: float) -> tuple[int, int, np.ndarray]:
    """(low, step, P(X < low + step), P(X < low + 2 * step), ...) until it can no longer be told from 1.

    Only the stretch around the mean is computed, in at most about ``POINTS``
    places: a rate above some ten thousand gives numbers in small steps.
    """
    if mean <= 0:
        return 0, 1, np.ones(1)
    low, high = max(0, int(mean - 12 * mean**0.5)), int(mean + 12 * mean**0.5) + 30
    step = -(-(high - low) // POINTS)
    k = np.arange(low, high, step, dtype=float) + (step - 1) / 2  # the middle of each step
    if mean < 10_000:
        logs = k * np.log(mean) - mean - np.array([math.lgamma(x + 1) for x in k])
    else:
        # The same by Stirling's formula, as a series in the small relative distance from the mean.
        off = (k - mean) / mean
        logs = -mean * sum((-off) ** n / (n * (n - 1)) for n in range(2, 12)) - np.log1p(off) / 2
    cdf = np.cumsum(np.exp(logs - logs.max()))
    cdf /= cdf[-1]
    return low + (step - 1) // 2, step, cdf[: int(np.searchsorted(cdf, 1)) + 1]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``source``, ``rate`` and its distribution (``low``, ``step``, ``cdf``) for each source of ``docs``.

    Sizes are characters of text. Without ``weights`` all sources weigh the
    same. With them, weights are relative, and sources that are not named
    weigh nothing. An empty source (no characters) keeps the rate 1.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighed = sizes.join(named, sizes["source"].eqNullSafe(named["source"]), "left").select(
            sizes["source"], "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighed = weighed.withColumn("weight", F.when(F.col("size") > 0, F.col("weight")).otherwise(0.0))
    # One row: the totals of the per-source sums.
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    size, weight = totals["all_size"] or 0, totals["all_weight"] or 0.0
    if size and not weight:
        raise ValueError("no source of the documents has a positive weight")
    rate = F.when(F.col("size") > 0, F.col("weight") / F.lit(weight or 1.0) * F.lit(float(size)) / F.col("size")).otherwise(1.0)

    def invert(batches):
        for batch in batches:
            low, step, cdf = zip(*map(poisson_cdf, batch.column("rate").to_pylist())) if len(batch) else ((), (), ())
            yield {"source": batch.column("source"), "rate": batch.column("rate"), "low": low, "step": step, "cdf": [c.tolist() for c in cdf]}

    kind = docs.schema["source"].dataType.simpleString()
    return map_batches(weighed.select("source", rate.alias("rate")), f"source {kind}, rate double, low bigint, step bigint, cdf array<double>", invert)


def mix_sources(docs: DataFrame, work_dir: str, weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The documents, repeated so that sources reach their target weights, in random order.

    Returns all columns of ``docs`` and ``copy``, the copy's number from 1
    (``copy_`` if the documents have such a column). Documents are drawn by
    their ``doc_id`` and text, so those without an id are drawn one by one,
    and rows repeated with id and text get the same number of copies. Null
    sources count as one source; an empty table gives no rows. ``docs``
    should come from files: rows are numbered to spread them, and a lost task
    must find them in the same order again. The rates (one row per source)
    are written to ``work_dir``, a new folder that all executors share, so
    that their size is known when the join with the documents is planned.
    """
    rates = materialize(repetition_rates(docs, weights), f"{work_dir}/rates")
    taken = docs.columns
    copy, place, key, cdf, low, step, row, stretch = (
        free_name(n, taken) for n in ("copy", "place", "rate_source", "rate_cdf", "rate_low", "rate_step", "row_number", "copy_stretch"))
    rates = rates.select(F.col("source").alias(key), F.col("low").alias(low), F.col("step").alias(step), F.col("cdf").alias(cdf))
    identity = [F.col("doc_id").cast("string"), F.col("text")]
    # 52 hash bits give a number between 0 and 1, as exact as a double.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("copies"), *identity), 12) / F.lit(float(1 << 52))
    copies = F.col(low) + F.col(step) * F.size(F.filter(F.col(cdf), lambda p: p <= draw))
    # Many copies of one row are made some at a time.
    first = F.col(stretch) * STRETCH + 1
    mixed = (
        docs.withColumn(row, F.monotonically_increasing_id()).join(rates, F.col("source").eqNullSafe(F.col(key)))
        .withColumn(copy, copies).where(F.col(copy) > 0)
        .select(*taken, row, copy, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(copy) - 1) / STRETCH))).alias(stretch))
        .select(*taken, row, F.explode(F.sequence(first, F.least(copy, first + STRETCH - 1))).alias(copy))
        .withColumn(place, F.xxhash64(F.lit(seed), F.lit("place"), *identity, F.col(row), F.col(copy)))
    )
    return mixed.repartition(F.col(place)).sortWithinPartitions(place).drop(place, row)
