"""Shingling and fast similarity sketches.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match
in each coordinate with probability equal to the Jaccard similarity of their sets, and the number
of matches satisfies Chernoff bounds, even for small sets. Sketching ``n`` elements into ``t``
coordinates takes about ``n + t log t`` hash evaluations instead of ``n * t``.
"""

import math
from collections.abc import Iterator

import numpy as np

from tallygate.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes

EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def hashed_shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    padded = np.zeros(len(words.codes) + width * len(words.counts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    shingles = window_hashes(padded, width)
    start = 0
    for count in words.counts.tolist():
        hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        start += count + width


def exact_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as ``hashed_shingle_sets``, as unhashed word tuples."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute the sketch of a set of hashes. Only the empty set leaves bins empty.

    Each of the first ``size`` rounds hashes every element to a random bin. Each of the next
    ``size`` rounds assigns all elements to one bin in turn, filling any that are still empty. A
    bin keeps the minimum value from the earliest round that hit it, so the loop can stop early
    once all bins are filled.
    """
    sketch = np.full(size, EMPTY_BIN, np.uint64)
    batch_rounds = math.ceil(size * (math.log(size) + 1) / max(len(elements), 1))
    for start in range(0, 2 * size, batch_rounds):
        rounds = np.arange(start, min(start + batch_rounds, 2 * size), dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        random_bins = (hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)
        bins = np.where(rounds < size, random_bins, rounds - size)
        values = rounds << _VALUE_BITS | hashes & (2**_VALUE_BITS - 1)
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() != EMPTY_BIN:
            break
    return sketch


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per sketch and band, hashed from the band's index and coordinates."""
    bands = sketches.reshape(len(sketches), -1, band_width)
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for coordinate in range(band_width):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, coordinate])
    return keys.view(np.int64)


def parities(elements: np.ndarray, size: int) -> np.ndarray:
    """Return the parity of the element count in each of ``size`` buckets.

    The Hamming distance between two parity vectors is a lower bound on the size of the symmetric
    difference of their sets.
    """
    return (
        np.bincount(((elements >> 32) * size >> 32).view(np.int64), minlength=size) & 1
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    padded = np.pad(bits.astype(np.uint8), ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.int64)
