"""Web pages in compressed WARC archives that are read by byte ranges through an index.

Every record is a gzip member of its own. The index comes first: once the members' lengths are
known, each record's archive, offset, length, URL and digest is written before any archive is. The
archives then follow in index order, one file each. A reader needs the index rows of the pages it
wants and fetches neighbouring records with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.tables import column, saved
from spreadledger.llm.words import slices
from spreadledger.workspace import new_run_dir

END = "\r\n"
#: What Spark's text writer puts after each record: a gzip member without content, which readers skip.
SEPARATOR = gzip.compress(b"", mtime=0)
#: Payloads shorter than this are stored every time.
SMALLEST_REVISIT = 1000
#: Ranges less than ``GAP`` bytes apart are fetched together, up to ``READ_BYTES`` at a time.
GAP, READ_BYTES = 64 << 10, 8 << 20

LISTED = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    archive_bytes: int = 32 << 20,
    date: str | None = None,
) -> tuple[str, DataFrame]:
    """Write one WARC record per page; return the archives' folder and the index.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes the largest page id becomes a response
    and the others revisits of it. NULL html is an empty payload, a NULL url an empty one. Rows that
    repeat an id and its payload are all written. ``archive_bytes`` is the usual size of a file.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        column(id_column).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(column(url_column), F.lit("")), r"[\x00-\x20\x7f]", "").alias("url"),
        F.coalesce(column(html_column), F.lit("")).alias("html"),
    ).select("*", F.octet_length("html").cast("long").alias("payload_bytes"), F.sha1("html").alias("payload_digest"))

    # Written first so that the planner knows its size: a small table is broadcast, a large one joined.
    repeated = saved(
        rows.filter(F.col("payload_bytes") >= SMALLEST_REVISIT)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies"),
        "web-archive",
    )
    typed = (
        rows.join(repeated, ["payload_digest", "payload_bytes"], "left")
        .withColumn("refers_to", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")))
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
        .withColumn("record", F.concat(_header(date), F.when(F.col("record_type") == "response", F.col("html")).otherwise("")))
    )
    members = saved(
        typed.select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "record").mapInArrow(
            _compress, f"{LISTED}, length long, member binary"
        ),
        "web-archive",
    )
    n_archives = int((members.agg(F.sum("length")).first()[0] or 0) // archive_bytes) + 1

    # Rows that are alike in the order's columns have equal records, so both uses of it agree.
    order = ["page_id", "url", "payload_digest"]
    placed = members.withColumn("archive", F.pmod(F.xxhash64(*order), F.lit(n_archives)).cast("int"))
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stored = F.col("length") + len(SEPARATOR)
    index = saved(placed.drop("member").withColumn("offset", F.coalesce(F.sum(stored).over(before), F.lit(0))), "web-archive")
    folder = new_run_dir(pages.sparkSession, "web-archive")
    (
        placed.select("archive", *order, "member")
        .repartition(n_archives, "archive")
        .sortWithinPartitions("archive", *order)
        .select("archive", F.col("member").cast("string").alias("value"))
        .write.partitionBy("archive")
        .option("maxRecordsPerFile", 0)
        .option("encoding", "ISO-8859-1")
        .text(folder, lineSep=SEPARATOR.decode("latin-1"))
    )
    return folder, index


def read_records(folder: str, selected: DataFrame) -> DataFrame:
    """The records that ``selected`` rows of the index point to, with their payloads.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``; a
    revisit has the length and digest of the payload it refers to, and a NULL ``payload``. A payload
    that doesn't have its record's digest is an error.
    """
    wanted = selected.select("archive", "offset", "length")
    n_reads = int((wanted.agg(F.sum("length")).first()[0] or 0) // READ_BYTES) + 1
    return (
        wanted.repartition(n_reads, "archive", F.floor(F.col("offset") / READ_BYTES))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(lambda batches: _read(batches, folder), f"{LISTED}, payload binary")
    )


def _header(date: str) -> Column:
    """The record's header and the HTTP header in front of the payload."""
    response = F.col("record_type") == "response"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END * 2),
    )
    block_bytes = F.octet_length(http) + F.when(response, F.col("payload_bytes")).otherwise(0)
    revisit = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: <urn:page:"),
        F.coalesce(F.col("refers_to").cast("string"), F.lit("")),
        F.lit(f">{END}"),
    )
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "),
        F.col("record_type"),
        F.lit(f"{END}WARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{END}WARC-Date: {date}{END}WARC-Target-URI: "),
        F.col("url"),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit(END),
        F.when(response, "").otherwise(revisit),
        F.lit(f"Content-Type: application/http; msgtype=response{END}Content-Length: "),
        block_bytes.cast("string"),
        F.lit(END * 2),
        http,
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "record"):
            members = [gzip.compress(f"{x}{END * 2}".encode(), mtime=0) for x in part.column("record").to_pylist()]
            names = [name for name in part.schema.names if name != "record"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in names), pa.array([len(x) for x in members]), pa.array(members, pa.binary())],
                [*names, "length", "member"],
            )


def _open(folder: str, archive: int) -> pa.NativeFile:
    """The one file of an archive, on whatever storage the folder's address names."""
    address = re.sub("^file:/(?!/)", "file:///", folder)
    system, path = fs.FileSystem.from_uri(address) if ":" in address else (fs.LocalFileSystem(), address)
    files = system.get_file_info(fs.FileSelector(f"{path}/archive={archive}"))
    (file,) = [x.path for x in files if x.base_name.startswith("part-")]
    return system.open_input_file(file)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    file, opened = None, None
    for batch in batches:
        ranges = list(zip(*(batch.column(k).to_pylist() for k in ("archive", "offset", "length")), strict=True))
        first = 0
        while first < len(ranges):
            archive, start, length = ranges[first]
            last, end = first + 1, start + length
            while last < len(ranges) and ranges[last][0] == archive and ranges[last][1] - end <= GAP:
                if (further := ranges[last][1] + ranges[last][2]) - start > READ_BYTES:
                    break
                last, end = last + 1, further
            if archive != opened:
                file, opened = _open(folder, archive), archive
            data = file.read_at(end - start, start)
            rows = [_record(data[at - start : at - start + n]) for _, at, n in ranges[first:last]]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
            first = last


SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _record(member: bytes) -> dict:
    head, http, payload = gzip.decompress(member).removesuffix(END.encode() * 2).split(END.encode() * 2, 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
    sent = dict(line.split(": ", 1) for line in http.decode().split(END)[1:])
    page, digest = fields["WARC-Record-ID"][10:-1], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"The record of page {page} is damaged.")
    return {
        "page_id": int(page) if page else None,
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(sent["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if response else int(fields["WARC-Refers-To"][10:-1]),
        "payload": payload if response else None,
    }
