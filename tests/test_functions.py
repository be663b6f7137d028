"""Column expressions on small hand-made rows, including odd ones."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from gustline.functions import epoch_seconds, hash_uniform, parse_number, parse_reading_time
from gustline.operators.cleaning import drop_missing


def test_parse_reading_time_examples(spark):
    rows = [
        ("2024-01-01 00:00:00",), (" 2024-01-01T00:00:00 ",), ("bad",), ("",), ("2022-02-30 10:00:00",),
        ("31/12/2022 23:50",), (None,), ("NaT",), ("2024-01-01 24:00:00",), ("2024-01-01 00:00:00.5",),
    ]
    df = spark.createDataFrame(rows, "t string").select(parse_reading_time("t").alias("ts"))
    got = [r["ts"] for r in df.collect()]
    want = datetime.datetime(2024, 1, 1)
    assert got[:2] == [want, want]
    assert got[2:] == [None] * 8


def test_parse_is_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
        row = df.select(parse_reading_time("t").alias("ts")).select("ts", epoch_seconds("ts").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["ts"] == datetime.datetime(2024, 3, 10, 2, 30)
    assert row["e"] == 1710037800.0


def test_epoch_seconds_example(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string")
    assert df.select(epoch_seconds(parse_reading_time("t"))).first()[0] == 1704067200.0


def test_parse_number_tokens(spark):
    texts = ["5.5", " -1e3 ", "+.5", "x", "NaN", "inf", "-Infinity", "INF", "", None, "1.2.3", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("v"))
    got = [r["v"] for r in df.collect()]
    assert got[:3] == [5.5, -1000.0, 0.5]
    assert got[3] is None
    assert math.isnan(got[4])
    assert got[5:8] == [float("inf"), float("-inf"), float("inf")]
    assert got[8:] == [None, None, None, None]


def test_dirty_values_table(spark):
    # Made-up rows mirroring typical logger faults.
    rows = [
        ("2024-01-01 00:00:00", "5.5", "0.3"),
        ("bad", "5.5", "0.3"),
        ("2024-01-01 00:20:00", "x", "0.3"),
        ("2024-01-01 00:30:00", "5.5", "NaN"),
        ("2024-01-01 00:40:00", None, "0.3"),
        ("2024-01-01 00:50:00", "inf", "0.3"),
    ]
    df = spark.createDataFrame(rows, "t string, w string, q string").select(
        parse_reading_time("t").alias("ts"), parse_number("w").alias("w"), parse_number("q").alias("q")
    )
    kept = drop_missing(df.where(F.col("ts").isNotNull()), ["w", "q"]).collect()
    assert [r["ts"].minute for r in kept] == [0, 50]
    assert kept[1]["w"] == float("inf")


def test_hash_uniform_matches_hex_prefix(spark):
    import hashlib

    df = spark.range(1, 50).select("id", hash_uniform("split", 42, "id").alias("u"))
    for r in df.collect():
        h = hashlib.md5(f"split:42:{r['id']}".encode()).hexdigest()
        assert r["u"] == pytest.approx(int(h[:8], 16) / 2**32, abs=0)
