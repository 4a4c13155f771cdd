"""Write web pages to WARC archives, and normalise archives that are one long gzip stream.

A reader can only seek in a compressed archive when each record is a gzip member of its
own. Archives compressed as one stream have to be inflated from the start for every read.
The normaliser inflates such a stream once, record by record, writes every record as its
own member, and writes an index of the members beside the archive.

Tasks open files through Arrow's file systems, so the folder can be any that Arrow and all
executors reach. A file is written under a name of its attempt and then renamed, so a task
that is run again leaves no half file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored
from ordermill.session import fresh_dir

ARCHIVE_BYTES = 64 << 20  # payload bytes after which a new archive begins
LEAST_SHARED = 100  # bytes from which an equal payload is stored once
INDEX = "path string, offset long, length long, record_id string, record_type string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the headers of the response and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    target = "".join(c for c in url or "" if c.isprintable())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _commit(system: fs.FileSystem, written: str, path: str) -> None:
    """Give a finished file its name."""
    system.move(written, path)


def _writer(folder: str, date: str):
    """Writes rows to archives that are one gzip stream each."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        stream, size = None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if stream is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    stream, size = gzip.GzipFile(fileobj=(raw := system.open_output_stream(f"{base}/{name}.part")), mode="wb", compresslevel=1, mtime=0), 0
                payload = (row.html or "").encode()
                refers_to = None if pd.isna(row.refers_to) else row.refers_to
                stream.write(_record(row.page_id, row.url, b"" if refers_to is not None else payload, row.payload_bytes, row.payload_digest, refers_to, date))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    stream.close(), raw.close()
                    _commit(system, f"{base}/{name}.part", f"{base}/{name}")
                    yield pd.DataFrame({"path": [f"{folder}/{name}"]})
                    stream = None
        if stream is not None:
            stream.close(), raw.close()
            _commit(system, f"{base}/{name}.part", f"{base}/{name}")
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})
    return write


def read_record(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record: its bytes, its header fields in lower case, and its block; None at the end."""
    head = []
    while (line := stream.readline()).strip() or not head:
        if not line:
            return None
        if line.strip():
            head.append(line)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in head[1:])}
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise EOFError(f"record {fields.get('warc-record-id')} ends early")
    return b"".join(head) + b"\r\n" + block + b"\r\n\r\n", fields, block


def _normaliser(folder: str):
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base)
        for path in (p for batch in batches for p in batch["path"]):
            source, at = fs.FileSystem.from_uri(path)
            name, attempt, offset, index = path.rsplit("/", 1)[1], uuid.uuid4().hex, 0, []
            with source.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as inflated, \
                    target.open_output_stream(f"{base}/{name}.{attempt}", compression=None) as out:
                stream = io.BufferedReader(inflated, 1 << 16)
                while (record := read_record(stream)) is not None:
                    member = gzip.compress(record[0], compresslevel=6, mtime=0)
                    out.write(member)
                    index.append((f"{folder}/{name}", offset, len(member), record[1].get("warc-record-id"), record[1].get("warc-type")))
                    offset += len(member)
            columns = [c.split()[0] for c in INDEX.split(", ")]
            with target.open_output_stream(f"{base}/{name}.index.{attempt}", compression=None) as out:
                out.write("".join(json.dumps(dict(zip(columns, x, strict=True))) + "\n" for x in index).encode())
            _commit(target, f"{base}/{name}.{attempt}", f"{base}/{name}")
            _commit(target, f"{base}/{name}.index.{attempt}", f"{base}/{name}.index.json")
            yield pd.DataFrame(index, columns=columns)
    return rewrite


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives (column path) so that each record is a member of its own.

    Each archive is inflated once as a stream and rewritten under its name in ``folder``,
    with the index beside it in ``<name>.index.json``, a JSON line for each record. Works
    on one long gzip stream as well as on many members. Returns the index: path, offset,
    length, record_id, record_type. An empty list of archives gives an empty index.
    """
    files = archives.select("path").repartition(max(1, min(10_000, archives.count())))
    return stored(files.mapInPandas(_normaliser(folder), INDEX), "index")


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read records by their place in the archive."""
    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rsplit(":", 1)[1]) if urn else None

    for batch in batches:
        for path, entries in batch.groupby("path", sort=False):
            system, at = fs.FileSystem.from_uri(path)
            rows = []
            with system.open_input_file(at) as file:
                for entry in entries.sort_values("offset").itertuples():
                    file.seek(entry.offset)
                    _, fields, block = read_record(io.BytesIO(gzip.decompress(file.read(entry.length))))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    size = int(http.lower().partition(b"content-length:")[2].split()[0]) if revisit else len(payload)
                    digest = fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, fields["warc-type"],
                                 number(fields.get("warc-refers-to")), None if revisit else payload))
                    if len(rows) == 500:
                        yield _records(rows)
                        rows = []
            yield _records(rows)


def _records(rows: list[tuple]) -> pd.DataFrame:
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    out = pd.DataFrame(rows, columns=columns, dtype=object)  # as floats, large ids would lose digits
    return out.assign(refers_to=pd.array(out["refers_to"].tolist(), dtype="Int64"))


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index names, each read from its own place in its archive.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.
    Size and digest of a response come from the payload as read; those of a revisit from
    its headers, which tell them of the payload it refers to.
    """
    return index.mapInPandas(_fetch, RECORDS)


def write_pages(pages: DataFrame, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page, then return the index of the normalised archives.

    ``pages`` has page_id, url and html; other columns are ignored. Of pages whose payload
    (html in UTF-8, empty when null) is equal and has at least 100 bytes, the one with the
    smallest page_id is stored as a response and the others as revisits of it. Rows that
    repeat a page_id and payload are all stored alike. ``date`` is the capture time written
    to all records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    first = (sized.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    marked = sized.join(first, "payload_digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string"))).drop("first")
    folder = fresh_dir(pages.sparkSession, "archives")
    written = stored(marked.mapInPandas(_writer(f"{folder}/streams", date), "path string"), "written")
    return normalise_archives(written, f"{folder}/records")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    return read_archives(write_pages(read_table(spark, root, "pages"))).drop("payload", "url")
