"""WARC archives of web pages and a globally ordered index of their captures.

Pages become WARC records; of pages with the same large payload one is a
full response and the others revisit it.  Each archive file gives a run of
index entries sorted by URL key and time.  The runs are cut at common
borders, and every task merges its pieces of all runs with a loser tree, so
the pieces together list the capture history of each URL in global order.
"""

from __future__ import annotations

import hashlib
import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import saved, table
from gustline.session import fresh_path, ship_by_value

CRLF = "\r\n"


@dataclass(frozen=True)
class ArchiveConfig:
    """Payloads of at least ``revisit_bytes`` are stored once."""

    revisit_bytes: int = 1000
    records_per_file: int = 10_000


def write_archives(pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html).

    An optional timestamp column ``captured_at`` gives the capture time; it
    is the start of 1970 where missing.  A null html is an empty payload.  Of
    equal large payloads the largest page_id is the response (all rows that
    repeat this id are); rows without page_id are always responses.
    """
    time = F.col("captured_at").cast("timestamp") if "captured_at" in pages.columns else F.lit(None).cast("timestamp")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        "page_id", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.date_format(F.coalesce(time, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    large = rows.where((F.col("size") >= config.revisit_bytes) & F.col("page_id").isNotNull())
    stored = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stored = saved(stored.select("digest", "first"), "payloads")
    rows = rows.join(stored, "digest", "left").withColumn("again", F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), "size", F.lit(CRLF * 2))
    block = F.when(F.col("again"), http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(F.col("again"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            F.col("again"),
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", page("first")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF), F.col("block"), F.lit(CRLF),
    )
    # The text writer ends every row with the record's last line break.
    (
        rows.withColumn("block", block).select(record.alias("value"))
        .write.option("lineSep", CRLF).option("maxRecordsPerFile", config.records_per_file).text(path)
    )


def parse_records(data: bytes):
    """(offset, length, headers, block) of the records of one archive file."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode("utf-8", "replace").split(CRLF)[1:]
        headers = dict(x.split(": ", 1) for x in lines if ": " in x)
        end = body + int(headers["Content-Length"])
        yield at, end + 4 - at, headers, data[body:end]
        at = end + 4


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then the rest."""
    rest = (url or "").partition("://")[2] or (url or "")
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


class LoserTree:
    """Merges sorted runs with one comparison per level for each item.

    Inner nodes keep the loser of the match between their two sides; only the
    path of the last winner is played again.
    """

    def __init__(self, runs: list, key):
        self.runs, self.key, self.n = [iter(r) for r in runs], key, len(runs)
        self.heads = [next(r, None) for r in self.runs]
        self.keys = [None if h is None else key(h) for h in self.heads]
        self.losers = [-1] * self.n
        for i in range(self.n):
            self._play(i)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.keys[a], self.keys[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _play(self, winner: int) -> None:
        node = (winner + self.n) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to come waits here for its opponent
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.n and self.heads[best := self.losers[0]] is not None:
            yield self.heads[best]
            self.heads[best] = head = next(self.runs[best], None)
            self.keys[best] = None if head is None else self.key(head)
            self._play(best)


_ENTRY = (
    "run string, url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, offset long, record_bytes long"
)


def read_index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archive files, sorted within each file.  Sizes and
    digests of responses are taken from the stored payload itself."""

    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:") : -1]) if urn else None

    def run(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for offset, size, head, block in parse_records(data.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].partition(":")[2]
                    length = int(http.rpartition(b": ")[2])
                    if kind == "response":
                        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
                    rows.append((
                        name.rpartition("/")[2], url_key(head.get("WARC-Target-URI")), head["WARC-Date"], number(head.get("WARC-Record-ID")),
                        kind, number(head.get("WARC-Refers-To")), digest, length, offset, size,
                    ))
                rows.sort(key=_order)
                fields = [x.strip().split(" ") for x in _ENTRY.split(",")]
                columns = list(zip(*rows)) or [()] * len(fields)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, fields)],
                    [name for name, _ in fields],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, _ENTRY)


def _order(row: tuple) -> tuple:
    return row[1], row[2], -1 if row[3] is None else row[3]


def merged_index(runs: DataFrame) -> DataFrame:
    """All entries in global order of URL key, time and page_id.

    A URL with very many captures is cut by time and page as well.
    """

    def merge(batches):
        pieces: dict = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault(row[0], []).append(row)
        block = []
        for row in LoserTree(list(pieces.values()), _order):
            block.append(row)
            if len(block) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)
                block = []
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)

    order = ["url_key", "captured_at", F.coalesce("page_id", F.lit(-1))]
    return runs.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(merge, runs.schema)


def capture_index(pages: DataFrame, config: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Archive ``pages`` in the shared folder and return the merged index."""
    path = fresh_path(pages.sparkSession, "llm", "warc")
    write_archives(pages, path, config)
    return merged_index(saved(read_index_runs(pages.sparkSession, path), "runs"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture index of all pages."""
    return capture_index(table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        F.col("run").alias("file"), "offset", "record_bytes",
    )


ship_by_value(sys.modules[__name__])
