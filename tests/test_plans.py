"""Physical plans: what is read, what is shuffled, where Python runs."""

import os
import re

import pytest

from feedlake import jobs
from feedlake.tables import FeedTables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + _formatted(df)


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(df):
    """Input columns of every shuffle or broadcast exchange of the plan."""
    text = _formatted(df)
    return re.findall(r"\(\d+\) (?:Broadcast)?Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def no_broadcasts(spark):
    """Joins planned as if no side were small enough to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["archive_integrity_check", "content_duplicates", "daily_volume_by_flow",
                                  "download_status_summary", "stored_size_mismatch", "trailer_count_check"])
def test_reports_over_content_do_not_shuffle_it(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    assert not any(re.search(r"\bcontent#", cols) for cols in exchange_inputs(df))


@pytest.mark.parametrize("name,python_nodes", [
    ("flow_filter", 0), ("object_names", 0), ("download_status_summary", 0), ("retry_failed_uploads", 0),
    ("filename_parts", 0), ("receipt_failure_summary", 0), ("orphan_objects", 0),
    ("manifest_explode", 1), ("latest_listing_per_day", 1), ("ingest_status_by_day", 2),
    ("archive_integrity_check", 1), ("trailer_count_check", 1),
])
def test_python_runs_only_where_needed_and_once(spark, tables, name, python_nodes):
    text = _formatted(getattr(jobs, name)(spark, tables))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", text)) == python_nodes


def test_scans_read_only_needed_columns_and_push_filters(spark, tables):
    text = _formatted(jobs.flow_filter(spark, tables))
    assert "content:binary" not in re.search(r"ReadSchema: (.*)", text).group(1)
    names = _formatted(jobs.object_names(spark, tables))
    assert re.search(r"ReadSchema: struct<file_name:string>", names)
    sizes = _formatted(jobs.file_size_quantiles_by_flow(spark, tables))
    assert re.search(r"PushedFilters: \[IsNotNull\(status\), EqualTo\(status,200\)\]", sizes)


def test_choosing_the_latest_response_aggregates_before_the_shuffle(spark, tables):
    text = _formatted(jobs.latest_listing_per_day(spark, tables))
    # A partial aggregate sits below every exchange of the choice.
    assert re.search(r"(Sort|Hash)Aggregate[^\n]*\n[^\n]*\+- Exchange", text) or "partial_max" in text
    assert "partial_max" in text
