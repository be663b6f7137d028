"""CSV exports in real folders: splits, headers, rejected and unreadable files."""

import pytest

from gustline.plans.file_jobs import ingest_all_farms, ingest_folders
from gustline.plans.ingestion import ingest
from gustline.sources.folders import NoInputFiles, list_files, scan_folders
from tests.test_sensor_files import FILES

FARMS = "farm_name string, folder string, file_prefix string, file_suffix string"


@pytest.fixture
def farms(spark):
    return spark.createDataFrame([("Farm A", "farm a [1]/data", "comma_", ".csv"), ("Farm B", "none", "x", "y")], FARMS)


@pytest.fixture
def root(tmp_path):
    """The made-up exports as real files, and one of many lines."""
    big = "b,a\n" + "".join(f"{i},\"{i % 7}\"\r\n" for i in range(3_000)) + "b,a\n"
    for name, text in {**FILES, "comma_10.csv": big, "comma_11.csv": "\n \n"}.items():
        path = tmp_path / "farm a [1]" / "data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path


def table_of(spark, root):
    """The same files as a table with their whole text."""
    rows = [(str(p.relative_to(root)), p.stat().st_size, p.read_bytes().decode()) for p in root.rglob("*.*") if p.is_file()]
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, content string")


def test_folders_give_the_rows_of_whole_files(spark, root, farms):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        scan = scan_folders(spark, str(root), farms)
        whole = ingest(table_of(spark, root), farms)
        names = ["farm", "windmill_id", "a", "b", "c"]
        number = lambda v: None if v is None or not v.strip().isdigit() else float(v)
        found = sorted(((r[0], r[1], *map(number, r[2:])) for r in scan.rows.select(names).collect()), key=repr)
        wanted = sorted(map(tuple, whole.rows.select([n for n in names]).collect()), key=repr)
        assert len(found) == 3_007 and found == wanted
        assert scan.rows.where("windmill_id = 'comma_10'").rdd.getNumPartitions() > 10
        report = {r["file_path"].rsplit("/", 1)[1]: (r["rejected"], r["data_rows"]) for r in scan.report.collect()}
        assert report == {r["file_path"].rsplit("/", 1)[1]: (r["rejected"], r["data_rows"]) for r in whole.report.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_unreadable_file_is_reported_and_the_others_are_read(spark, root, farms):
    # A checksum beside the file that does not fit, as after a damaged copy.
    broken = root / "farm a [1]" / "data" / ".comma_0.csv.crc"
    broken.write_bytes(b"crc\0" + (512).to_bytes(4, "big") + b"\0\0\0\1")
    scan = scan_folders(spark, str(root), farms)
    reasons = {r["file_path"].rsplit("/", 1)[1]: r["reason"] for r in scan.report.where("rejected").collect()}
    assert reasons == {"comma_0.csv": "unreadable", "comma_2.csv": "long line", "comma_3.csv": "empty"}
    assert {r[0] for r in scan.rows.select("windmill_id").distinct().collect()} == {"comma_1", "comma_10", "comma_4", "comma_8"}


def test_no_matching_file_is_an_error(spark, root, farms):
    with pytest.raises(NoInputFiles):
        scan_folders(spark, str(root), farms.where("farm_name = 'Farm B'"))
    assert list_files(spark, str(root)).count() == len(FILES) + 2


def test_a_later_ingest_sees_new_files(spark, tmp_path, farms):
    import pyarrow as pa
    import pyarrow.parquet as pq

    def deliver(name, turbine, lines):
        """One more part of the files table, not written by Spark."""
        text = "time_stamp,wind_speed_3_avg\n" + "2024-01-01 00:00:00,5\n" * lines
        row = {"file_path": [f"f/comma_{turbine}.csv"], "size_bytes": [len(text)], "modified_at": [None], "content": [text]}
        schema = pa.schema([("file_path", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us")), ("content", pa.string())])
        pq.write_table(pa.table(row, schema), tmp_path / "sensor_files.parquet" / name)

    (tmp_path / "sensor_files.parquet").mkdir()
    spark.createDataFrame([("F", "f", "comma_", ".csv")], FARMS).write.parquet(str(tmp_path / "farms.parquet"))
    deliver("a.parquet", 1, 3)
    assert ingest_all_farms(spark, str(tmp_path)).count() == 3
    deliver("b.parquet", 2, 4)
    assert ingest_all_farms(spark, str(tmp_path)).count() == 7
    assert ingest_all_farms(spark, str(tmp_path), refresh=True).count() == 7


def test_folder_ingest_saves_typed_rows(spark, tmp_path, farms):
    path = tmp_path / "farm a [1]" / "data" / "comma_3.csv"
    path.parent.mkdir(parents=True)
    path.write_text("time_stamp,b\n2024-01-01 00:00:00,5\nbad,x\n")
    rows = ingest_folders(spark, str(tmp_path), farms)
    assert sorted(map(tuple, rows.collect())) == [("Farm A", "comma_3", "2024-01-01 00:00:00", 5.0), ("Farm A", "comma_3", "bad", None)]
