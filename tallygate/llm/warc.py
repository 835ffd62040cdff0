"""Read and write web pages as folders of Zstandard WARC archives, with payload deduplication."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm.columns import text_or_empty
from tallygate.llm.files import (
    TaskDirectory,
    repartition_by_file_size,
    open_file,
    read_manifest,
    write_manifest,
)
from tallygate.llm.tasks import SLICE_BYTES, Columns, map_partitions
from tallygate.llm.warc_format import ArchiveWriter, Record, WarcError, read_archive
from tallygate.operators.joins import lookup
from tallygate.storage import SharedPath, materialize

ARCHIVE_BYTES = 256 * 2**20
# Below this size, a revisit record's overhead would exceed the payload bytes it saves.
MIN_REVISIT_BYTES = 100

_EXTENSION = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "X-Page-ID"
_UNKNOWN_URL = "urn:x-unknown"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_DICTIONARY_BYTES = 64 * 2**10
_SAMPLE_PAGES, _SAMPLE_BYTES = 256, 8 * 2**10
_RECORD_COLUMNS = {
    "archive": "string",
    "offset": "bigint",
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "refers_to_record": "string",
    "payload": "binary",
    "error": "string",
}


def write_warc(
    pages: DataFrame,
    folder: SharedPath,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new folder.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisit records. A null ``html`` becomes an empty
    payload, and payloads are never truncated. A null id or URL is read back as null; URL characters
    outside visible ASCII are percent-encoded. A row without an id becomes a revisit of a duplicate
    that has one. Duplicate rows produce duplicate records, empty input produces no archives, and
    other columns are ignored.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    dictionary = _train_dictionary(df, date)
    output_dir = TaskDirectory(folder.uri)

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (_build_record(page, date) for page in _iter_rows(batches))
        for first_record in records:
            file_name, stream = output_dir.create(_EXTENSION)
            with stream:
                writer = ArchiveWriter(stream, dictionary)
                for record in chain([first_record], records):
                    writer.write(record)
                    if stream.tell() >= archive_bytes:
                        break
                file_size = stream.tell()
            yield {"file": [file_name], "file_bytes": [file_size]}

    originals = (
        df.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    df = lookup(df, materialize(originals.drop("copies")), ["digest"])
    write_manifest(
        map_partitions(df, write_archives, "file string, file_bytes bigint"), folder
    )


def read_warc(folder: SharedPath, strict: bool = True) -> DataFrame:
    """Read the archives that ``write_warc`` committed to a folder, one row per record.

    An invalid record fails the job. With ``strict=False`` it becomes a row with only
    ``archive``, ``offset`` and ``error`` set.
    """
    return _read(read_manifest(folder), TaskDirectory(folder.uri).open, strict)


def read_warc_files(folder: SharedPath, strict: bool = True) -> DataFrame:
    """Like ``read_warc``, but read every ``.warc.zst`` file under a folder, from any writer."""
    reader = folder.spark.read.options(
        pathGlobFilter=f"*{_EXTENSION}", recursiveFileLookup=True
    )
    listing = reader.format("binaryFile").load(folder.path)
    files = listing.selectExpr("_metadata.file_path AS file", "length AS file_bytes")
    return _read(repartition_by_file_size(files), open_file, strict)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-256 per response or revisit, and the page referenced.

    All three are null for a revisit whose response is missing from ``records``.
    """
    captures = materialize(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_record",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id refers_to_record", "page_id refers_to", *payload_cols
    )
    revisits = captures.filter("record_type = 'revisit'").drop(*payload_cols)
    revisits = lookup(revisits, originals.distinct(), ["refers_to_record"])
    resolved_df = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _build_record(page: dict, date: str) -> Record:
    is_revisit = page.get("original") not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _UNKNOWN_URL if page["url"] is None else quote(page["url"], _VISIBLE_ASCII)
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[_PAGE_ID_HEADER] = str(page["page_id"])
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return Record(
        fields, http_headers.encode() + (b"" if is_revisit else page["payload"])
    )


def _train_dictionary(df: DataFrame, date: str) -> bytes | None:
    """Train a compression dictionary on a small sample. It affects only the archive size."""
    truncated_df = df.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    sample = truncated_df.limit(_SAMPLE_PAGES).collect()
    records = [_build_record(page.asDict(), date).to_bytes() for page in sample]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails on too few pages, and the dictionary is optional.
        return None


def _read(
    files: DataFrame, opener: Callable[[str], BinaryIO], strict: bool
) -> DataFrame:
    def iter_archive_rows(file_name: str) -> Iterator[dict]:
        with opener(file_name) as stream:
            for offset, record in read_archive(stream):
                if strict and isinstance(record, WarcError):
                    raise WarcError(f"{file_name} at byte {offset}: {record}")
                yield {"archive": file_name, "offset": offset, **_record_to_row(record)}

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            iter_archive_rows(entry["file"]) for entry in _iter_rows(batches)
        )
        for chunk in _chunk_by_size(rows):
            yield {
                column: [row.get(column) for row in chunk] for column in _RECORD_COLUMNS
            }

    return map_partitions(
        files, read_archives, ", ".join(map(" ".join, _RECORD_COLUMNS.items()))
    )


def _chunk_by_size(rows: Iterator[dict]) -> Iterator[list[dict]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += 512 + len(row.get("payload", b""))
        if chunk_bytes >= SLICE_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    yield chunk


def _record_to_row(record: Record | WarcError) -> dict:
    if isinstance(record, WarcError):
        return {"error": str(record)}
    page_id = record.field(_PAGE_ID_HEADER) or ""
    url = record.field("WARC-Target-URI")
    return {
        "record_id": record.field("WARC-Record-ID"),
        "record_type": record.field("WARC-Type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": None if url == _UNKNOWN_URL else url,
        "date": record.field("WARC-Date"),
        "refers_to_record": record.field("WARC-Refers-To"),
        "payload": record.payload,
    }
