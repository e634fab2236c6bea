import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm.mixing import mix_sources, poisson_cdf, repetition_rates

SCHEMA = "doc_id bigint, text string, source string, copy int"


def _docs(spark, sizes):
    rows, n = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            rows.append((n, "ten chars.", source, 5))
            n += 1
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.5, 900.0, 9_999.0, 10_001.0, 1e7, 1e12])
def test_cdf_has_the_mean_and_ends_at_one(mean):
    low, step, cdf = poisson_cdf(mean)
    assert cdf[-1] == pytest.approx(1, abs=1e-12) and len(cdf) < 4000
    assert low + step * sum(1 - cdf) == pytest.approx(mean, rel=1e-6, abs=1e-9)
    if low == 0:
        assert cdf[0] == pytest.approx(math.exp(-mean))
    else:
        places = low + step * np.arange(len(cdf))
        spread = np.diff(cdf, prepend=0) @ (places - mean) ** 2.0
        assert spread == pytest.approx(mean, rel=0.01)


def test_documents_without_an_id_are_drawn_one_by_one(spark, tmp_path):
    docs = spark.createDataFrame([(None, f"text {i:04}", "a", 1) for i in range(4000)], SCHEMA)
    for seed in (0, 5):
        mixed = mix_sources(docs, str(tmp_path / str(seed)), seed=seed).withColumn("at", F.spark_partition_id())
        copies = Counter(r.text for r in mixed.collect())
        assert abs(len(copies) - 4000 * (1 - math.exp(-1))) < 150 and abs(sum(copies.values()) - 4000) < 300
    # Equal documents without an id are spread, too.
    alike = spark.createDataFrame([(None, "same text", "a", 1)] * 4000, SCHEMA).coalesce(2)
    sizes = [mix_sources(alike, str(tmp_path / f"s{seed}"), seed=seed).groupBy(F.spark_partition_id()).count().collect() for seed in range(3)]
    assert any(len(s) > 1 or s == [] for s in sizes)


def test_a_tiny_source_is_repeated_in_stretches(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x", "tiny", 1), (2, "y" * 100_000, "big", 1)], SCHEMA)
    mixed = mix_sources(docs, str(tmp_path / "a"))
    tiny = mixed.where("source = 'tiny'")
    n = tiny.count()
    assert abs(n - 50_000) < 1500 and tiny.agg({"copy_": "max"}).first()[0] == n == tiny.select("copy_").distinct().count()


def test_sources_reach_their_weights(spark, tmp_path):
    docs = _docs(spark, {"hot": 6000, "small": 1000, None: 3000})
    mixed = mix_sources(docs, str(tmp_path / "a"))
    assert mixed.columns == ["doc_id", "text", "source", "copy", "copy_"]
    shares = Counter(r.source for r in mixed.select("source").collect())
    assert all(abs(n - 10_000 / 3) < 250 for n in shares.values()) and len(shares) == 3
    weighed = mix_sources(docs, str(tmp_path / "b"), {"hot": 1, "small": 3})
    shares = Counter(r.source for r in weighed.select("source").collect())
    assert abs(shares["hot"] - 2500) < 250 and abs(shares["small"] - 7500) < 450 and len(shares) == 2


def test_copies_are_numbered_repeatable_and_shuffled(spark, tmp_path):
    docs = _docs(spark, {"a": 300, "b": 30})
    first = [(r.doc_id, r.copy_) for r in mix_sources(docs, str(tmp_path / "a"), seed=3).collect()]
    again = [(r.doc_id, r.copy_) for r in mix_sources(docs.repartition(5), str(tmp_path / "b"), seed=3).collect()]
    assert sorted(first) == sorted(again) and len(set(first)) == len(first)
    top = Counter(d for d, _ in first)
    assert all((d, c) in set(first) for d, n in top.items() for c in range(1, n + 1))
    b = [i for i, (d, _) in enumerate(first) if d >= 300]
    assert max(b) - min(b) > len(first) / 2


def test_odd_tables(spark, tmp_path):
    empty = _docs(spark, {"a": 1}).limit(0)
    assert mix_sources(empty, str(tmp_path / "a")).count() == 0
    blank = spark.createDataFrame([(None, None, None, None), (1, "", "a", 1), (2, None, "a", 1)], SCHEMA)
    assert {r.rate for r in repetition_rates(blank).collect()} == {1.0}
    mix_sources(blank, str(tmp_path / "b")).collect()
    with pytest.raises(ValueError, match="positive weight"):
        repetition_rates(_docs(spark, {"a": 2}), {"other": 1.0})
