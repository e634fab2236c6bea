from pyspark.sql import functions as F

from feedlake.functions.names import base_name, csv_object_name, download_url, escapes_root, name_parts, safety_issues


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    return [r[0] for r in df.select(expr(F.col("n"))).collect()]


def test_object_names_replace_every_gz_case_sensitively(spark):
    names = ["C:\\d\\a.gz.gz", "/x/bigz.gz", "/x/bigz.GZ", "s p.gz", "plain", "outbound\\V_1.gz", "a&b.gz"]
    assert _one(spark, csv_object_name, names) == [
        "a.csv.csv", "bigz.csv", "bigz.GZ", "s p.csv", "plain", "V_1.csv", "a&b.csv"]
    assert _one(spark, base_name, ["dir/sub\\f.gz", "f.gz"]) == ["f.gz", "f.gz"]


def test_download_urls_are_form_encoded_without_keys(spark):
    urls = _one(spark, lambda c: download_url("https://feed.invalid/download", c), ["a&b.gz", "s p é.gz"])
    assert urls == ["https://feed.invalid/download?filename=a%26b.gz",
                    "https://feed.invalid/download?filename=s+p+%C3%A9.gz"]


def test_names_escaping_the_root(spark):
    values = ["../x", "/x", "\\x", "a/../b", "a\\..\\b", "a..b", "ok.gz", "outbound\\x.gz"]
    assert _one(spark, escapes_root, values) == [True, True, True, True, True, False, False, False]


def test_safety_labels_are_sorted_and_complete(spark):
    # Made-up names, one per kind of problem.
    got = dict(zip(
        ["_x y.gz", "a&b.gz", "é.GZ", "../q'.gz", "S0142_20240101_II_20240101000000.gz"],
        _one(spark, safety_issues, ["_x y.gz", "a&b.gz", "é.GZ", "../q'.gz", "S0142_20240101_II_20240101000000.gz"]),
    ))
    assert got["_x y.gz"] == ["blank", "hidden"]
    assert got["a&b.gz"] == ["url_reserved"]
    assert got["é.GZ"] == ["no_gz", "non_ascii"]
    assert got["../q'.gz"] == ["escapes_root", "hidden", "quote", "separator"]
    assert got["S0142_20240101_II_20240101000000.gz"] == []


def test_name_parts_need_valid_dates(spark):
    rows = _one(spark, name_parts, [
        "S0142_20211115_DF_20240314140804.gz", "S0142_20230229_DF_20240314140804.gz",
        "S0142_20211115_DF_20240314250804.gz", "s0142_20211115_DF_20240314140804.gz",
        "archive/S0142_20211115_D1_20240314140804.gz", "S0142_20211115_DF_20240314140804.gz\n",
    ])
    assert [r["matches"] for r in rows] == [True, False, False, False, True, False]
    assert rows[0]["flow"] == "S0142" and str(rows[0]["settlement_date"]) == "2021-11-15"
    assert str(rows[0]["created_at"]) == "2024-03-14 14:08:04" and rows[4]["run_type"] == "D1"


def test_creation_times_do_not_depend_on_the_time_zone(spark):
    import datetime as dt

    from feedlake.functions.names import name_parts

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        # 01:30 on that day does not exist on London's clocks.
        names = spark.createDataFrame([("S0142_20240330_SF_20240331013000.gz",), ("S0142_20240330_SF_20240331250000.gz",)], "n string")
        got = [r.p.created_at for r in names.select(name_parts("n").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 3, 31, 1, 30), None]
