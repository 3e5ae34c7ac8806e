"""Tokenize batches of text into flat arrays of words and word n-grams. These functions run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 4 * 2**20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``_SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (sizes.cumsum() - sizes) // _SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace into a flat word array and offsets. Text i spans ``offsets[i]:offsets[i + 1]``."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    # Leading or trailing whitespace produces empty tokens.
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return words.dictionary_encode().filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n + 1)-gram hash."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ASCII-lowercased word shingles as sorted signed 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.append(
        hash_strings(words.dictionary)[words.indices.to_numpy()],
        np.zeros(shingle_size, np.uint64),
    )
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for step in range(shingle_size):
        shingles = extend_hashes(
            shingles, word_hashes[step : step + len(words)] * (step < words_remaining)
        )
    shingles = shingles.view(np.int64)
    return [
        _sorted_distinct(shingles[start:end][: max(end - start - shingle_size + 1, 1)])
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
