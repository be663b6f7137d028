"""Raw CSV exports: picking, rejection, alignment by header name, tagging."""

import datetime
import time

import pytest
from pyspark.sql import functions as F

from gustline.plans.ingestion import NoInputFiles, ingest
from gustline.sources.sensor_files import file_report, header_columns, parse_files, pick_files, tag_source, text_rows

FOLDER = "farm_a/data"
# Made-up export files covering the odd cases of real deliveries.
FILES = {
    "comma_0.csv": "a,b\n1,2\n3,NA\n",
    "comma_1.v2.csv": "b,a,c\r\n20,10,30\r\n",
    "comma_2.csv": "a,b\n1,2\n3,4,5\n",
    "comma_3.csv": "",
    "comma_4.csv": "a,b\n5,6\n7",
    "comma_5.csv": "a,b",
    "comma_8.csv": 'a,b\n"9",\n\n',
    "other.csv": "a,b\n1,2\n",
    "comma_6.txt": "a,b\n1,2\n",
    "Comma_9.csv": "a,b\n1,2\n",
    "sub/comma_7.csv": "a,b\n1,2\n",
}


@pytest.fixture(scope="module")
def tables(spark):
    when = datetime.datetime(2024, 1, 1)
    rows = [(f"{FOLDER}/{n}", len(c.encode()), when, c) for n, c in FILES.items()]
    files = spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp_ntz, content string")
    farms = spark.createDataFrame(
        [("Farm A", FOLDER, "comma_", ".csv"), ("Farm B", "farm_b/data", "comma_", ".csv")],
        "farm_name string, folder string, file_prefix string, file_suffix string",
    )
    return files, farms


def test_report(tables):
    files, farms = tables
    parsed = parse_files(pick_files(files, farms))
    got = {r["file_path"].split("/", 2)[2]: (r["status"], r["data_rows"]) for r in file_report(parsed).collect()}
    assert got == {
        "comma_0.csv": ("accepted", 2),
        "comma_1.v2.csv": ("accepted", 1),
        "comma_2.csv": ("rejected", 0),
        "comma_3.csv": ("rejected", 0),
        "comma_4.csv": ("accepted", 2),
        "comma_5.csv": ("accepted", 0),
        "comma_8.csv": ("accepted", 1),
    }


def test_long_files_take_time_in_proportion(tables, spark):
    """Checking a file must not split its whole text once more for each line."""
    _, farms = tables
    files = spark.createDataFrame(
        [(f"{FOLDER}/comma_{i}.csv", 1, "a,b\n" + "1,2\n" * 20_000 + last) for i, last in enumerate(["3", "3,4,5"])],
        "file_path string, size_bytes bigint, content string",
    )
    began = time.monotonic()
    accepted = tag_source(parse_files(pick_files(files, farms))).where("not rejected").select("farm", "windmill_id").collect()
    assert [tuple(r) for r in accepted] == [("Farm A", "comma_0")]
    assert time.monotonic() - began < 30


def test_rows_aligned_by_name(tables):
    files, farms = tables
    parsed = tag_source(parse_files(pick_files(files, farms)))
    names = header_columns(parsed)
    assert names == ["a", "b", "c"]
    rows = sorted(tuple(r) for r in text_rows(parsed, names, keep=["windmill_id"]).collect())
    assert rows == [
        ("comma_0", "1", "2", None),
        ("comma_0", "3", None, None),
        ("comma_1", "10", "20", "30"),
        ("comma_4", "5", "6", None),
        ("comma_4", "7", None, None),
        ("comma_8", "9", None, None),
    ]


def test_ingest_types_and_error(tables, spark):
    files, farms = tables
    result = ingest(files, farms, ["Farm A"], time_col="a")
    assert result.rows.columns == ["farm", "windmill_id", "a", "b", "c"]
    assert dict(result.rows.dtypes)["b"] == "double"
    assert result.rows.count() == 6
    with pytest.raises(NoInputFiles):
        ingest(files, farms, ["Farm B"])
