"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallygate.llm.word_cache import WordCache, word_keys
from tallygate.llm.words import (
    texts_to_bytes,
    concat_ranges,
    sizes_to_offsets,
    bytes_to_texts,
)

# Token ids are returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256

_IS_VISIBLE = np.array([0x21 <= code <= 0x7E for code in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
# Pre-tokenizer split pattern of word-level BPE vocabularies. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers whose output for a word does not depend on the surrounding text.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file and end-of-document token id. ``path`` must exist on every executor."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text bounds."""
        ids, bounds = _get_encoder(self.path).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _WordCachingEncoder:
    """Tokenizer wrapper that produces identical ids but only tokenises uncached words.

    Texts are split only at known token boundaries. For tokenizers whose boundaries are not known,
    each text is treated as a single word.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._cuts_at_words = _cuts_at_words(config)
        self._token_bytes = _token_bytes(config) if self._cuts_at_words else None
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_bounds = texts_to_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_bounds] = True
        if self._cuts_at_words:
            is_boundary[_word_boundaries(content, text_bounds)] = True
        word_bounds = np.flatnonzero(is_boundary)
        keys = word_keys(content, word_bounds)
        starts, sizes = self._cache.find(keys)

        cache_misses = np.flatnonzero(starts == 0)
        words = (
            bytes_to_texts(content, word_bounds).take(cache_misses).dictionary_encode()
        )
        codes = words.indices.to_numpy()
        new_ids, new_starts, new_sizes = self._ask_tokenizer(words.dictionary)
        word_idx = np.empty(len(new_sizes), np.int64)
        word_idx[codes] = cache_misses
        self._cache.add(keys[word_idx], new_ids, new_starts, new_sizes)

        sizes[cache_misses] = new_sizes[codes]
        bounds = sizes_to_offsets(sizes)
        ids = self._cache.ids.take(concat_ranges(starts, sizes), mode="clip").astype(
            ID_TYPE, copy=False
        )
        uncached_ids = new_ids[concat_ranges(new_starts[codes], sizes[cache_misses])]
        ids[concat_ranges(bounds[cache_misses], sizes[cache_misses])] = uncached_ids
        return ids, bounds[word_bounds.searchsorted(text_bounds)]

    def _ask_tokenizer(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise ``words`` and return the ids with each word's start offset and token count."""
        content, bounds = texts_to_bytes(words)
        can_concat = (
            np.isin(content[bounds[:-1]], list(b" \n"))
            & _IS_VISIBLE[content[bounds[1:] - 1]]
        )
        can_concat &= self._token_bytes is not None
        parts, offset = [np.empty(0, ID_TYPE)], 0
        starts, sizes = np.empty((2, len(words)), np.int64)
        for mask, encode in (
            (can_concat, self._ask_as_text),
            (~can_concat, self._ask_word_by_word),
        ):
            word_idx = np.flatnonzero(mask)
            for start in range(0, len(word_idx), _WORDS_PER_CALL):
                batch_idx = word_idx[start : start + _WORDS_PER_CALL]
                ids, id_bounds = encode(words.take(batch_idx))
                starts[batch_idx], sizes[batch_idx] = offset + id_bounds[:-1], np.diff(
                    id_bounds
                )
                parts.append(ids)
                offset += len(ids)
        return np.concatenate(parts), starts, sizes

    def _ask_as_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one concatenated text, about three times faster than word by word.

        Only valid for words whose token boundaries are preserved by concatenation.
        """
        content, bounds = texts_to_bytes(words)
        text = content.tobytes().decode()
        [tokens] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(tokens.ids, ID_TYPE)
        token_bounds = sizes_to_offsets(self._token_bytes[ids])
        if token_bounds[-1] != len(content):
            return self._ask_word_by_word(words)
        return ids, token_bounds.searchsorted(bounds)

    def _ask_word_by_word(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        tokens = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
        return np.array(tokens.ids, ID_TYPE), bounds


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _WordCachingEncoder:
    return _WordCachingEncoder(path)


def _word_boundaries(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets of spaces or newlines next to a word, and full stops or commas after one.

    Words in the next text are ignored, because trailing whitespace may form a single token.
    """
    is_text_bound = np.zeros(len(content) + 1, bool)
    is_text_bound[text_bounds] = True
    positions = np.flatnonzero(content[1:-1] <= ord(".")) + 1
    before, current, after = (content[positions + offset] for offset in (-1, 0, 1))
    is_space = np.isin(current, list(b" \n"))
    is_punctuation = np.isin(current, list(b".,"))
    is_word_adjacent = (
        _IS_VISIBLE[before] | _IS_ALPHANUMERIC[after] & ~is_text_bound[positions + 1]
    )
    return positions[
        is_space & is_word_adjacent | is_punctuation & _IS_ALPHANUMERIC[before]
    ]


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id for a plain byte-level BPE, otherwise ``None``."""
    model = config["model"]
    affix_options = ("continuing_subword_prefix", "end_of_word_suffix")
    if config["pre_tokenizer"]["type"] != "ByteLevel" or model["type"] != "BPE":
        return None
    if any(
        model.get(option) for option in ("unk_token", "byte_fallback", *affix_options)
    ):
        return None
    sizes = {id_: len(token) for token, id_ in model["vocab"].items()}
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(id_, 0) for id_ in range(max(sizes, default=0) + 1)])


def _cuts_at_words(config: dict) -> bool:
    """Return whether the tokenizer is known to start a new token at all ``_word_boundaries``."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    for token in config["added_tokens"]:
        text = token["content"]
        if (
            token["lstrip"]
            or token["rstrip"]
            or set(text) & set(" \n.,")
            or text[:1].isalnum()
        ):
            return False
    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not normalizers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            *rest,
        ]:
            return (
                pattern == _WORD_PATTERN
                and all(step["type"] == "ByteLevel" for step in rest)
                and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            )
    return False
