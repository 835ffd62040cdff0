import json
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallygate.llm import wavelet
from tallygate.llm.token_shards import Shard, TokenShards
from tallygate.llm.tokens import Encoding, _WordCachingEncoder, vocabulary_path
from tallygate.llm.wavelet import WaveletMatrix
from tallygate.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \t\n\r\u00a0\u2003\x1c\x85aZ9'.,<é\u0301Σİ茶😀\0",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding(vocabulary_path("byte_bpe_50k.json"), end_id=2)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    encoding = Encoding(vocabulary_path(vocabulary), end_id=7)
    tokenizer = Tokenizer.from_file(encoding.path)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ids, offsets = encoding.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_independent_of_next_text_in_batch(vocabulary):
    encoding = Encoding(vocabulary_path(vocabulary), end_id=7)
    short_texts = [
        "".join(parts) for parts in product(["", *" \n\t\u00a0a9.,"], repeat=4)
    ]
    interleaved_texts = [
        text for short_text in short_texts for text in (short_text, "Next")
    ]
    for texts in (["end.\n\n", "Next"], ["end.\n\n", "", "9"], interleaved_texts):
        ids, offsets = encoding.encode(pa.array(texts))
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == reference_token_ids(texts, encoding)


def test_encodes_full_text_when_tokenizer_can_merge_across_spaces(tmp_path):
    model = {"vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]], "type": "BPE"}
    (tmp_path / "tokenizer.json").write_text(json.dumps({"model": model}))
    ids, _ = Encoding(str(tmp_path / "tokenizer.json"), end_id=9).encode(
        pa.array(["a a", ""])
    )
    assert ids.tolist() == [2, 0, 9, 9]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (512, 2), (3_001, 300), (999, 2**32)]
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    ids = np.random.default_rng(0).integers(alphabet, size=length)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in [*ids[:20].tolist(), 0, 1, alphabet, 2**40, -1]:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == (ids == token_id).sum()


def test_sharded_corpus_supports_read_count_and_search(folder, tmp_path, encoding):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id % 90, doc_id))
            for doc_id in range(300, 100, -1)
        ),
    ]
    corpus_df = with_conflicting_columns(documents(rows).repartition(3))
    shards = TokenShards(folder / "a corpus").write(
        corpus_df, encoding, shard_tokens=5_000
    )
    shard_files = list(Path(shards.folder.path).glob("*.tgwm"))
    (tmp_path / "a corpus" / "part-of-a-failed-attempt.tgwm").write_bytes(
        shard_files[0].read_bytes()
    )

    stored_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids([row[1] for row in rows], encoding),
    )
    actual = [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    token_stream = [
        (row.doc_id, token)
        for row in stored_rows
        for token in unpack_token_ids(row.ids)
    ]
    assert len(shard_files) > 5 and sum(
        file.stat().st_size for file in shard_files
    ) < 2 * len(token_stream)
    start = len(token_stream) - 12_000
    stop = len(token_stream) + 5
    expected_tokens = [
        (position, token) for position, (_, token) in enumerate(token_stream)
    ][start:stop]
    assert sorted(shards.tokens_between(start, stop).collect()) == expected_tokens
    assert dict(shards.counts([2, 2, 60_000]).collect()) == {2: len(rows), 60_000: 0}
    end_token_positions = {
        (doc_id, position)
        for position, (doc_id, token) in enumerate(token_stream)
        if token == 2
    }
    assert set(shards.occurrences(2).collect()) == end_token_positions


def test_write_accepts_empty_corpus_and_rejects_overwrite(folder, encoding):
    shards = TokenShards(folder)
    with pytest.raises(FileNotFoundError):
        shards.documents()
    assert shards.write(documents([]), encoding).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        shards.write(documents([]), encoding)


def test_rejects_corrupt_shard():
    tokens = WaveletMatrix.build(np.arange(1_000))
    content = Shard(pa.array([1]), np.array([0, 1_000]), tokens).to_bytes()
    bit_flipped = content[:-20] + bytes([content[-20] ^ 1]) + content[-19:]
    for corrupt_content in (
        content[:10],
        content[:-1],
        bit_flipped,
        b"ZIP!" + content[4:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            Shard.from_bytes(corrupt_content)


def test_uncached_words_are_concatenated_and_encoded_once(encoding):
    encoder = _WordCachingEncoder(encoding.path)
    texts = [f" {generate_text(100, 1)}", f"\n{generate_text(100, 2)}"]
    encoder._tokenizer = tokenizer = Mock(wraps=encoder._tokenizer)
    expected = [
        token for ids in reference_token_ids(texts, encoding) for token in ids[:-1]
    ]
    assert [encoder.encode(pa.array(texts))[0].tolist() for _ in range(2)] == [
        expected
    ] * 2
    assert [name for name, *_ in tokenizer.method_calls] == [
        "encode_batch_fast",
        "encode",
    ]
    # Only words ending in a non-ASCII letter lack a guaranteed token boundary before the next word.
    assert {word[-1] for word in tokenizer.encode.call_args.args[0]} == {"ö"}


@pytest.mark.parametrize(
    ("slot_bits", "most_ids"), [(2, 10_000), (12, 20), (12, 10_000)]
)
def test_word_cache_distinguishes_similar_words_at_any_capacity(
    encoding, slot_bits, most_ids
):
    encoder = _WordCachingEncoder(encoding.path)
    encoder._cache = WordCache(slot_bits, most_ids)
    texts = [
        char * size + suffix
        for char in "a\0é"
        for size in range(28)
        for suffix in ("", "b")
    ]
    texts += [f" {text}" for text in texts]
    for batch in (texts[::2], texts, texts[::-1], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [[*ids[start:stop].tolist(), 2] for start, stop in pairwise(offsets)]
        assert actual == reference_token_ids(batch, encoding)


def test_chunked_reordering_produces_identical_bit_planes(monkeypatch):
    ids = np.random.default_rng(0).integers(50_000, size=1_000)
    expected_planes = [
        plane.blocks.tobytes() for plane in WaveletMatrix.build(ids).planes
    ]
    monkeypatch.setattr(wavelet, "_STRETCH", 77)
    matrix = WaveletMatrix.build(ids)
    assert [plane.blocks.tobytes() for plane in matrix.planes] == expected_planes
    assert matrix.decode().tolist() == ids.tolist()
