"""WARC reader and writer tests. All pages and deliberately corrupted records are synthetic."""

import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tallygate.llm.warc import read_warc, read_warc_files, resolve_revisits, write_warc
from tallygate.llm.warc_format import Record, read_archive
from tests.llm.support import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-01-05\r\n"
    b"X-Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def outcomes(archive: bytes) -> list:
    records = (record for _, record in read_archive(io.BytesIO(archive)))
    return [
        record.payload if isinstance(record, Record) else str(record)
        for record in records
    ]


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(folder, tmp_path):
    nested_warc = THIRD_PARTY_WARC.decode()
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    pages = [
        (id_, f"https://a.example/{id_}", f"<p>{generate_text(40, id_)}")
        for id_ in range(100, 400)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "x\r\nWARC-Type: y", nested_warc),
        (4, "u", LONG_TEXT),
    ]
    pages += [
        (5, "u", below_threshold),
        (6, "u", below_threshold),
        (7, "u", at_threshold),
        (7, "u", at_threshold),
    ]
    revisits = [(8, "u", at_threshold), (None, "u", at_threshold)]
    pages_df = with_conflicting_columns(make_dataframe(PAGES_SCHEMA, revisits + pages))
    write_warc(pages_df, folder / "a crawl", archive_bytes=30_000)

    def make_expected_row(page: tuple, *record_fields) -> tuple:
        payload = (page[2] or "").encode()
        return (
            page[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    records_df = read_warc(folder / "a crawl")
    assert to_multiset(resolve_revisits(records_df)) == Counter(
        [make_expected_row(page, "response", None) for page in pages]
        + [make_expected_row(page, "revisit", 7) for page in revisits]
    )
    stored_rows = to_multiset(records_df.select("page_id", "url", "payload"))
    assert {
        (1, None, b""),
        (2, "", b""),
        (8, "u", b""),
        (4, "u", LONG_TEXT.encode()),
    } < set(stored_rows)
    assert (3, "x%0D%0AWARC-Type:%20y", THIRD_PARTY_WARC) in stored_rows
    assert (
        to_multiset(read_warc_files(folder).select("page_id", "url", "payload"))
        == stored_rows
    )
    archives = [path.read_bytes() for path in tmp_path.rglob("*.warc.zst")]
    assert len(archives) > 2 and {archive[:4] for archive in archives} == {
        make_skippable_frame(b"")[:4]
    }


@pytest.mark.parametrize("pages", [[], [(1, "u", "too little for a dictionary")]])
def test_round_trip_with_empty_or_single_page_input(folder, pages):
    write_warc(make_dataframe(PAGES_SCHEMA, pages), folder)
    assert resolve_revisits(read_warc(folder)).count() == len(pages)


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_zstd_dictionary_from_leading_frame(store):
    samples = [
        THIRD_PARTY_WARC + generate_text(30, seed).encode() for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2_000, samples)
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(THIRD_PARTY_WARC)
    dictionary_frame = make_skippable_frame(store(dictionary.as_bytes()))
    unknown_frame = make_skippable_frame(b"x", 0x184D2A50)
    assert outcomes(dictionary_frame + record + unknown_frame + record) == [
        b"hello",
        b"hello",
    ]
    assert [
        offset for offset, _ in read_archive(io.BytesIO(dictionary_frame + record))
    ] == [len(dictionary_frame)]
    assert "bad frame" in outcomes(record)[0]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/2.0", "unknown version"),
        (b"X-Note:", b"X Note", "malformed header"),
        (b"WARC-Date", b"WARC-Day", "missing WARC-Date"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + THIRD_PARTY_WARC, "Content-Length"),
        (b"hello", b"jello", "sha1 digest"),
    ],
)
def test_reader_reports_invalid_record_and_continues(old, new, complaint):
    error, payload = outcomes(
        b"".join(
            map(
                zstandard.compress,
                [THIRD_PARTY_WARC.replace(old, new), THIRD_PARTY_WARC],
            )
        )
    )
    assert complaint in error and payload == b"hello"


@pytest.mark.parametrize(
    ("tail", "complaint"),
    [
        (zstandard.compress(THIRD_PARTY_WARC)[:-3], "truncated"),
        (make_skippable_frame(b"late"), "only stand at the start"),
        (b"junk" + zstandard.compress(THIRD_PARTY_WARC), "not Zstandard"),
    ],
)
def test_reader_reports_invalid_frame_and_stops(tail, complaint):
    payload, error = outcomes(zstandard.compress(THIRD_PARTY_WARC) + tail)
    assert payload == b"hello" and complaint in error


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    folder, tmp_path
):
    valid_frame = zstandard.compress(THIRD_PARTY_WARC)
    (tmp_path / "crawl.warc.zst").write_bytes(valid_frame + valid_frame[:20])
    lenient_df = read_warc_files(folder, strict=False).select(
        "offset", "payload", "error"
    )
    assert lenient_df.collect() == [
        (0, b"hello", None),
        (len(valid_frame), None, "bad frame: truncated"),
    ]
    with pytest.raises(
        PythonException, match=f"crawl.warc.zst at byte {len(valid_frame)}"
    ):
        read_warc_files(folder).collect()
