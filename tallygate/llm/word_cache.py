"""An array-backed cache of token ids for short words, with vectorized batch lookups."""

import numpy as np

from tallygate.llm.words import concat_ranges, sizes_to_offsets

_KEY_BYTES = 24
_MAX_PROBES = 3
# Masks indexed by word length that pad a key with 0xFF, which never occurs in UTF-8. A word that
# is too long gets an all-padding key and is never cached.
_PADDING_MASKS = np.frombuffer(
    b"".join(
        bytes(length).ljust(_KEY_BYTES, b"\xff")
        for length in [*range(_KEY_BYTES + 1), 0]
    ),
    np.uint64,
).reshape(-1, _KEY_BYTES // 8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_keys(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a fixed-width key from each word's raw bytes, so cacheable words never share a key."""
    padded = np.concatenate([content, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(content) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys |= _PADDING_MASKS.take(np.diff(offsets), axis=0, mode="clip")
    return keys


class WordCache:
    """A fixed-size hash table of words to ``ids`` (100 MB by default). Overflow is not cached."""

    def __init__(self, slot_bits: int = 21, max_ids: int = 2**23) -> None:
        self.ids = np.zeros(max_ids, np.uint32)
        self._slot_bits = slot_bits
        # Each slot holds a key, then the offset and count of its ids. Offset 0 marks an empty slot.
        self._slots = np.zeros(
            (2**slot_bits + _MAX_PROBES, _KEY_BYTES // 8 + 1), np.uint64
        )
        self._used = 1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset into ``ids`` (0 on a cache miss) and its token count."""
        slots = self._first_slots(keys)
        entries = self._entries(keys, slots)
        misses = np.flatnonzero(entries == 0)
        for probe in range(1, _MAX_PROBES):
            entries[misses] = self._entries(
                keys.take(misses, axis=0), slots[misses] + probe
            )
            misses = misses[entries[misses] == 0]
        return entries >> 32, entries & 2**32 - 1

    def add(
        self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Insert distinct, uncached words, each with its range of ``ids``."""
        word_indices = np.flatnonzero(keys[:, 0] != _PADDING_MASKS[-1, 0])
        word_indices = word_indices[
            np.cumsum(sizes[word_indices]) <= len(self.ids) - self._used
        ]
        offsets = self._used + sizes_to_offsets(sizes[word_indices])
        self._used = offsets[-1]
        self.ids[offsets[0] : offsets[-1]] = ids[
            concat_ranges(starts[word_indices], sizes[word_indices])
        ]
        rows = np.column_stack(
            [
                keys[word_indices],
                (offsets[:-1] << 32 | sizes[word_indices]).astype(np.uint64),
            ]
        )
        slots = self._first_slots(keys[word_indices])
        for _ in range(_MAX_PROBES):
            candidates = np.flatnonzero(self._slots[slots, -1] == 0)
            inserted = candidates[np.unique(slots[candidates], return_index=True)[1]]
            self._slots[slots[inserted]] = rows[inserted]
            rows = np.delete(rows, inserted, axis=0)
            slots = np.delete(slots, inserted) + 1

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes ^= hashes >> 32 ^ column
            hashes *= _MULTIPLIER
        return (hashes >> 64 - self._slot_bits).view(np.int64)

    def _entries(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        *stored_keys, entries = self._slots.take(slots, axis=0).T
        is_match = np.logical_and.reduce(
            [query == stored for query, stored in zip(keys.T, stored_keys)]
        )
        return entries.view(np.int64) * is_match
