"""From raw documents to the token files of a training mixture.

The stages run one after another; each one's result is written as Parquet and
is the next one's input. They tell documents apart by row, so null and
repeated ids lose no document, and keep all columns. An empty table passes
through all stages as an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontaminate, mixing, simhash, token_files, toxicity
from feedlake.tables import read_table
from feedlake.workspace import materialize, new_run_dir


ROW = "pipeline_row"


def _numbered(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` with a number for each row, written once: ids may be missing or repeated."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{work_dir}/numbered", compression="zstd")


def _without(numbered: DataFrame, rejected: DataFrame, work_dir: str) -> DataFrame:
    """The numbered documents except for the rows in ``rejected``.

    Their numbers are written first, so that the join is planned by their true size.
    """
    rejected = materialize(rejected.select(ROW).distinct(), f"{work_dir}/rejected")
    return numbered.join(rejected, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    work = new_run_dir(spark, "drop-toxic")
    numbered = _numbered(docs, work)
    scores = toxicity.score_toxicity(numbered, read_table(spark, folder, "labels"), work, key=ROW)
    return _without(numbered, scores.where("predicted = 1"), work)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the first in the table."""
    work = new_run_dir(spark, "drop-near-duplicates")
    numbered = _numbered(docs, work)
    groups = simhash.near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"), work, shingle=3, radius=3)
    return _without(numbered, groups.where("doc_id != component_id").withColumnRenamed("doc_id", ROW), work)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain none of the folder's benchmark items."""
    work = new_run_dir(spark, "drop-benchmark-leaks")
    numbered = _numbered(docs, work)
    leaks = decontaminate.find_leaks(numbered.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"), work)
    return _without(numbered, leaks.withColumnRenamed("doc_id", ROW), work)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated and shuffled so that all sources weigh the same."""
    return mixing.mix_sources(docs, new_run_dir(spark, "mix")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mixture, and where each document lies in them."""
    work = new_run_dir(spark, "write-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, tokenizer, f"{work}/ids", work, end_id=1)
    return token_files.read_token_files(files, f"{work}/ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the last one's result."""
    work = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/stage-{number}")
    return docs
