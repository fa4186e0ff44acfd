"""Web archives: write pages as WARC, give every record its own gzip member, read by offset.

Crawlers and copy jobs often leave an archive as one gzip stream over the whole file, which can only
be read from its start. ``normalise_archives`` inflates each such stream once, in pieces of bounded
size, writes every record as a gzip member of its own and puts an index of offsets beside the new
archive. ``read_records`` then fetches any subset of records by those offsets.

Each task writes files under names of its own and reports them in its result. What a table of
archives or an index lists is complete; a file left by a lost task is listed nowhere.

Defined results: a null payload counts as empty, a null url is left out, an empty table gives no
archive, repeated rows give repeated records. A truncated or malformed archive fails the job with
the file's name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.files import new_name, open_for_reading, open_for_writing
from changelake.session import work_dir

BLOCK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
ID_PREFIX = "urn:page:"

INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, record_type string, target_uri string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields if v is not None), "", ""]).encode()


def _record(page_id, url, payload: bytes, first_id, captured: str) -> tuple[bytes, bytes]:
    """Head and body of a record; a revisit keeps the HTTP headers and leaves the payload out."""
    revisit = first_id is not None
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", len(payload))])
    body = http if revisit else http + payload
    head = _headers(
        "WARC/1.0",
        [
            ("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<{ID_PREFIX}{'' if page_id is None else page_id}>"),
            ("WARC-Date", captured),
            ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
            ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
            ("WARC-Refers-To", f"<{ID_PREFIX}{first_id}>" if revisit else None),
            ("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" if revisit else None),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(body)),
        ],
    )
    return head, body


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write each page as a WARC record, one gzip stream per archive; return the table of archives.

    Of pages with equal payloads the one with the smallest id is a response record and the others
    revisit it.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(f"`{page_id}`").alias("page_id"),
        F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Written first, so that its size is known when the join is planned: where few payloads repeat,
    # the pages themselves need no shuffle.
    firsts_path = f"{folder.rstrip('/')}/repeated-payloads"
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    firsts.where("copies > 1").drop("copies").write.parquet(firsts_path)
    rows = rows.join(spark.read.parquet(firsts_path), "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("first_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = None, None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    path = new_name(folder, ".warc.gz")
                    raw = open_for_writing(path)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=3, mtime=0)
                for part in _record(*row, captured):
                    out.write(part)
                out.write(b"\r\n\r\n")
                count += 1
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([count], pa.int64())})

    return _stored(rows.mapInArrow(write, "archive string, records bigint"), f"{folder.rstrip('/')}/archives")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The table of archives found under a folder."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select(F.col("path").alias("archive"))


def _read_headers(stream) -> dict[str, str] | None:
    """The next header block up to its blank line; None at the end of the stream."""
    first = stream.readline()
    if not first:
        return None
    fields = {"": first.strip().decode("utf-8", "replace")}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def split_members(source, target, archive: str) -> Iterator[dict]:
    """Copy the records of one gzip stream to ``target``, each as a member; yield their index rows."""
    inflated = io.BufferedReader(gzip.GzipFile(fileobj=source), BLOCK)
    offset = 0
    while (fields := _read_headers(inflated)) is not None:
        if not fields[""].startswith("WARC/"):
            raise ValueError(f"{archive}: no WARC record where one should begin: {fields['']!r}")
        size = int(fields["content-length"])
        member = zlib.compressobj(3, zlib.DEFLATED, GZIP)
        names = {"warc-type": "WARC-Type", "warc-record-id": "WARC-Record-ID", "warc-date": "WARC-Date"}
        head = _headers(fields[""], [(names.get(k, k), v) for k, v in fields.items() if k])
        length = target.write(member.compress(head)) or 0
        while size:
            block = inflated.read(min(size, BLOCK))
            if not block:
                raise ValueError(f"{archive}: ends within a record")
            size -= len(block)
            length += target.write(member.compress(block)) or 0
        if inflated.read(4) != b"\r\n\r\n":
            raise ValueError(f"{archive}: no end of record")
        length += target.write(member.compress(b"\r\n\r\n") + member.flush()) or 0
        yield {
            "offset": offset,
            "length": length,
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
        }
        offset += length


class _Counted:
    """A stream whose writes return their size."""

    def __init__(self, raw):
        self.raw = raw

    def write(self, data: bytes) -> int:
        if data:
            self.raw.write(data)
        return len(data)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) under ``folder`` with a member per record.

    Returns the index of all records. Beside each new archive lies ``<archive>.idx``, its part of the
    index as JSON lines.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                path = new_name(folder, ".warc.gz")
                with open_for_reading(archive) as source, open_for_writing(path) as raw:
                    rows = [{"archive": path, **row} for row in split_members(source, _Counted(raw), archive)]
                with open_for_writing(f"{path}.idx") as out:
                    out.write("".join(json.dumps(row) + "\n" for row in rows).encode())
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)

    listed = archives.select("archive")
    each = listed.repartition(max(1, listed.count()))
    return _stored(each.mapInArrow(rewrite, INDEX_SCHEMA), f"{folder.rstrip('/')}/index")


_INDEX_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
    ]
)


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point at. A revisit has the size and digest, but not the payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, source = None, None
        for batch in batches:
            rows, held = [], 0
            for at in batch.to_pylist():
                if at["archive"] != archive:
                    archive, source = at["archive"], open_for_reading(at["archive"])
                source.seek(at["offset"])
                stream = io.BytesIO(zlib.decompress(source.read(at["length"]), GZIP))
                warc, http = _read_headers(stream), _read_headers(stream)
                size = int(http["content-length"])
                payload = stream.read(size) if warc["warc-type"] == "response" else None
                rows.append(
                    {
                        "record_id": at["record_id"],
                        "record_type": warc["warc-type"],
                        "target_uri": at["target_uri"],
                        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
                        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:")
                        if payload is None
                        else payload_digest(payload),
                        "payload_bytes": size,
                        "payload": payload,
                    }
                )
                held += at["length"]
                if held > BLOCK:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return index.select("archive", "offset", "length", "record_id", "target_uri").mapInArrow(read, RECORD_SCHEMA)


_RECORD_ARROW = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives and report each page as its record gives it."""
    folder = work_dir(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/crawled")
    index = normalise_archives(archives, f"{folder}/normalised")
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_records(index).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
    )
