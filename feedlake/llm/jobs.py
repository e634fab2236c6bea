"""The corpus operators applied to a folder of tables, with the parameters used in production.

Every job takes (spark, folder), reads whole tables from the folder
(``documents``, ``pages``, ``labels``, ``benchmark``; one Parquet file or
folder each) and returns a DataFrame. Intermediate tables and output files go
to new folders under ``spark.checkpoint.dir``. Tokenizer files are taken from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import decontaminate, filter_audit, main_text, mixing, repeated_passages, simhash, source_divergence, toxicity, url_rules, warc
from feedlake.llm import exact_copies as copies
from feedlake.llm import token_counts as counts
from feedlake.llm import token_files as tokens
from feedlake.tables import read_table
from feedlake.workspace import new_run_dir

# Hosts and path prefixes that the crawl allows or blocks.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return copies.exact_copies(read_table(spark, folder, "documents"), new_run_dir(spark, "exact-copies"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), new_run_dir(spark, "near-duplicates"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules, new_run_dir(spark, "url-verdicts"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that all sources weigh the same."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), new_run_dir(spark, "mixed-sources"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), new_run_dir(spark, "toxicity"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other numbers and names."""
    return decontaminate.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), new_run_dir(spark, "benchmark-leaks"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and read back where each document lies."""
    work = new_run_dir(spark, "token-files")
    files = tokens.write_token_files(
        read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), f"{work}/ids", work, end_id=1)
    return tokens.read_token_files(files, f"{work}/ids")


# Digit groups of phone, card and account numbers, and addresses of machines and people.
PERSONAL = r"\b\d[\d .-]{6,}\d\b|\b[\w.+-]+@[\w-]+\.[\w.]+\b"


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, as it is and once numbers and addresses of people are masked."""
    return counts.count_tokens(counts.masking_edits(read_table(spark, folder, "documents"), PERSONAL, "<masked>"), _tokenizer("byte_bpe_50k.json"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then look every URL up in their index and read the records back."""
    work = new_run_dir(spark, "page-archives")
    captures = warc.write_archives(read_table(spark, folder, "pages"), f"{work}/archives", work)
    index = warc.write_index(captures, f"{work}/archives", work)
    found = warc.find_captures(captures.select("key"), index, f"{work}/archives")
    return warc.read_records(found, f"{work}/archives")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), new_run_dir(spark, "filter-audit"))


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of every source is from the others of its language, and in which terms."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"), new_run_dir(spark, "source-divergence"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), new_run_dir(spark, "repeated-passages"))
