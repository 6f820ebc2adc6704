"""WARC archives that store each payload once.

Archives are written and read as streams, one record in memory at a time, each
record compressed by itself (``.warc.gz``).  To deduplicate them only the headers
are shuffled: by payload digest, to find the first response with each payload,
and then back to their archive, which one task copies.  Payloads never move
between tasks.

A task writes under names that no other attempt uses, and names its archives only
when it has ended.  What a lost executor leaves behind is never read.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, record_batch, rows_of
from wordsift.plans.storage import write_table

# Compressed size after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
# Shorter payloads are stored each time: a revisit record would take as much room.
LEAST_BYTES = 100
PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = ("archive string, nth bigint, record_id string, record_type string, date string, url string, "
           "payload_digest string, payload_bytes bigint, refers_to string")
PATHS = "archive string"
PATHS_ARROW = pa.schema([("archive", pa.string())])


class Archives:
    """The archives that one task writes into a folder."""

    def __init__(self, folder: str):
        self.folder, self.names, self.stream = folder.rstrip("/"), [], None
        self.files, self.path = FileSystem.from_uri(self.folder)

    def add(self, fields: Iterable[tuple[str, str | None]], block: bytes) -> None:
        """Append one record; fields without a value are left out, and a URL's blanks and control characters are escaped."""
        if self.stream is None:
            self.files.create_dir(self.path, recursive=True)
            self.names.append(f"{uuid.uuid4().hex}.warc.gz")
            self.stream = self.files.open_output_stream(f"{self.path}/{self.names[-1]}", compression=None)
        lines = [f"{name}: {escaped(value)}\r\n" for name, value in fields if value is not None]
        head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        self.stream.write(gzip.compress(head + block + b"\r\n\r\n", 4))
        if self.stream.tell() >= ARCHIVE_BYTES:
            self.close()

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.stream = None

    def written(self) -> pa.RecordBatch:
        self.close()
        return record_batch([(f"{self.folder}/{name}",) for name in self.names], PATHS_ARROW)


def escaped(value: str) -> str:
    return value if " " < min(value, default="!") else re.sub("[\0-\x20]", lambda c: f"%{ord(c[0]):02X}", value)


def records(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an archive: its header fields under lower-case names, and its block."""
    files, path = FileSystem.from_uri(archive)
    with files.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{archive}: no record starts with {line[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.lstrip(" ")
            block = stream.read(int(fields["content-length"]))
            if len(block) < int(fields["content-length"]):
                raise ValueError(f"{archive}: its last record is cut off")
            yield fields, block


def now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for each page into ``folder``; the ``archive`` paths written.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are left out.  A page's record
    is named ``<urn:page:ID>``.  A null text is an empty payload, a null URL leaves the
    field out, and repeated rows have a record each.
    """
    date = now()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder)
        for batch in batches:
            for page, url, html in rows_of(batch):
                payload = html or b""
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
                archives.add([("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date), ("WARC-Target-URI", url),
                              ("WARC-Payload-Digest", f"sha256:{sha256(payload).hexdigest()}"),
                              ("Content-Type", "application/http; msgtype=response")], block)
        yield archives.written()

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    return write_table(rows.mapInArrow(run, PATHS), f"{folder.rstrip('/')}/index")


def spread(rows: DataFrame, archives: int) -> DataFrame:
    """The rows with those of each archive together, in as many partitions as there are archives."""
    return rows.repartitionByRange(max(1, archives), "archive")


def read_headers(archives: DataFrame) -> DataFrame:
    """The header of each record in the archives at the paths in ``archive``, numbered within its archive.

    The payload's size and SHA-256 are taken from the payload itself, or, for a
    revisit, from the headers it repeats.  A payload that does not match its
    stored SHA-256 raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows = []
                for nth, (fields, block) in enumerate(records(archive)):
                    rows.append((archive, nth, *header(fields, block)))
                    if len(rows) == 10_000:
                        yield record_batch(rows, schema)
                        rows = []
                yield record_batch(rows, schema)

    schema = arrow_schema(HEADERS)
    return spread(archives.select("archive"), archives.count()).mapInArrow(run, HEADERS)


def header(fields: dict[str, str], block: bytes) -> tuple:
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest")
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        size = int(stated[1]) if stated else None
    else:
        own = f"sha256:{sha256(payload).hexdigest()}"
        if digest and digest.startswith("sha256:") and digest != own:
            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
        digest = own
    return (fields["warc-record-id"], kind, fields.get("warc-date"), fields.get("warc-target-uri"), digest, size, fields.get("warc-refers-to"))


def originals(headers: DataFrame, order: list, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """For each payload that several records have, the ``original``: its first response by ``order``."""
    place = F.struct(*[c.alias(f"by{i}") for i, c in enumerate(order)], "archive", "nth", "record_id", "url", "date")
    found = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min(F.when(F.col("record_type") == "response", place)).alias("original"), F.count("*").alias("n"))
    return found.where("n > 1 and original is not null").select("payload_digest", "original")


def deduplicate(archives: DataFrame, folder: str, order: list | None = None, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Copy archives into ``folder`` with each payload stored once; the ``archive`` paths written.

    The first response with a payload keeps it.  The first is the least by ``order``,
    columns over ``read_headers`` (by default the record's date and id).  Every other record
    with that payload becomes a revisit record that names the first one, older
    revisit records too.  Payloads under ``least_bytes`` and revisit records whose
    response is in none of the archives stay as they are.
    """
    headers = write_table(read_headers(archives), f"{folder.rstrip('/')}/headers")
    # Stored first, so that the join can split a payload that very many records share.
    firsts = originals(headers, order or [F.col("date"), F.col("record_id")], least_bytes).checkpoint()
    same = (F.col("original.archive") == F.col("archive")) & (F.col("original.nth") == F.col("nth"))
    stored = same | F.col("original").isNull() | (F.col("payload_bytes") < least_bytes)
    resolved = headers.join(firsts, "payload_digest", "left").select(
        "archive", "nth", *[F.when(~stored, F.col(f"original.{c}")).alias(c) for c in ("record_id", "url", "date")])
    date = now()

    def copy(table: pa.Table) -> pa.Table:
        source = table["archive"][0].as_py()
        revisits = table.filter(table["record_id"].is_valid())
        first_of = dict(zip(revisits["nth"].to_pylist(), zip(*(revisits[c].to_pylist() for c in ("record_id", "url", "date")))))
        copies = Archives(folder)
        for nth, (fields, block) in enumerate(records(source)):
            copies.add(*(revisit(fields, block, first_of[nth], date) if nth in first_of else (renewed(fields, date), block)))
        return pa.Table.from_batches([copies.written()], PATHS_ARROW)

    copied = spread(resolved, archives.count()).groupBy("archive").applyInArrow(copy, PATHS)
    return write_table(copied, f"{folder.rstrip('/')}/index")


def renewed(fields: dict[str, str], date: str) -> list[tuple[str, str]]:
    """The header of a record that is copied at ``date``; the length is written anew."""
    return [(name, date if name == "warc-date" else value) for name, value in fields.items() if name != "content-length"]


def revisit(fields: dict[str, str], block: bytes, first: tuple, date: str) -> tuple[list, bytes]:
    """A record that names the first response with its payload; it keeps the HTTP headers and drops the payload."""
    http, blank, payload = block.partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http"):
        http, blank, payload = b"", b"", block
    digest = fields.get("warc-payload-digest") or f"sha256:{sha256(payload).hexdigest()}"
    return [("WARC-Type", "revisit"), ("WARC-Record-ID", fields["warc-record-id"]), ("WARC-Date", date), ("WARC-Target-URI", fields.get("warc-target-uri")),
            ("WARC-Payload-Digest", digest), ("WARC-Profile", PROFILE), ("WARC-Refers-To", first[0]), ("WARC-Refers-To-Target-URI", first[1]),
            ("WARC-Refers-To-Date", first[2]), ("Content-Type", fields.get("content-type"))], http + blank


def read_payloads(archives: DataFrame) -> DataFrame:
    """(record_id, url, payload) of each response in the archives."""
    schema = "record_id string, url string, payload binary"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                for fields, block in records(archive):
                    if fields["warc-type"] == "response":
                        yield record_batch([(fields["warc-record-id"], fields.get("warc-target-uri"), block.partition(b"\r\n\r\n")[2])], to)

    return spread(archives.select("archive"), archives.count()).mapInArrow(run, schema)


def page_number(record_id: str) -> Column:
    """The ``page_id`` in the name of a page's record."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives, deduplicate these, and read the header of each page's record back.

    Of pages with one payload, the one with the smallest ``page_id`` is stored.
    """
    written = write_pages(pages, f"{folder}/received")
    return read_headers(deduplicate(written, f"{folder}/deduplicated", [page_number("record_id")]))
