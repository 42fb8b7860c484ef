"""64-bit hashing of words and word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD_END = re.compile("[^ ](?= )")


def hash_words(texts: pa.Array, stem_length: int | None = None) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return its word hashes in order.

    A word longer than ``stem_length`` characters is followed by a second hash, of its prefix of that length.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    lengths = pc.utf8_length(vocabulary).to_numpy()
    hashes = _hash_strings(vocabulary, seed=0)
    keep_mask = lengths > 0
    if stem_length:
        hashes = np.column_stack(
            [
                hashes,
                _hash_strings(
                    pc.utf8_slice_codeunits(vocabulary, 0, stem_length), seed=1
                ),
            ]
        )
        keep_mask = np.column_stack([keep_mask, lengths > stem_length])
    keep_mask = keep_mask.take(word_indices, axis=0).ravel()
    flat_hashes = hashes.take(word_indices, axis=0).ravel()[keep_mask]
    offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
        word_lists.offsets.to_numpy() * (2 if stem_length else 1)
    ]
    return [flat_hashes[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. Shorter non-empty input gives one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    hashes = words[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * HASH_MULTIPLIER + words[offset : offset + n_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def cut_at_spaces(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Split a text into chunks of about ``size`` characters, breaking between a word and the following space."""
    start = 0
    while boundary := _WORD_END.search(text, start + size):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
