"""Exact membership testing over a known universe of keys, using a Bloom filter cascade.

The first filter holds the listed keys. The second holds the first's false positives from the universe,
the third holds the second's false positives from the listed keys, and so on until a level has none.
A key is listed if it passes an odd number of filters. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.llm.frames import broadcast_model, corpus_job
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each extra level costs a pass over the data, so use a false positive probability below the space-optimal 1/2.
_LATER_LEVEL_FPP = 1 / 256


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        is_match = np.ones(len(keys), bool)
        for word_indices, bit_masks in _bit_positions(
            keys, self.seed, self.n_hashes, len(self.words)
        ):
            is_match &= self.words[word_indices] & bit_masks != 0
        return is_match


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact for listed keys and keys in its universe. Other keys may be false positives."""

    levels: tuple[BloomFilter, ...] = ()

    @property
    def n_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        keys = keys.dictionary_encode()
        is_listed = np.zeros(len(keys.dictionary), bool)
        candidate_indices = np.arange(len(keys.dictionary))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.passes(keys.dictionary.take(candidate_indices))
            ]
            is_listed[candidate_indices] ^= True
        return is_listed[keys.indices.to_numpy()]


def filter_listed_keys(
    spark: SparkSession, cascade: BloomCascade, keys: Column | str
) -> Column:
    """Filter an array column to the keys that the cascade contains."""
    broadcast_cascade = broadcast_model(spark, cascade)

    @F.arrow_udf("array<string>")
    def filter_batch(arrays: pa.Array) -> pa.Array:
        is_listed = broadcast_cascade.value.contains(arrays.flatten())
        offsets = (
            pc.list_parent_indices(arrays)
            .to_numpy()[is_listed]
            .searchsorted(np.arange(len(arrays) + 1))
        )
        return pa.ListArray.from_arrays(offsets, arrays.flatten().filter(is_listed))

    return filter_batch(keys)


def build_cascade(
    listed_keys: DataFrame, universe: DataFrame, max_bytes: int = 256 * 2**20
) -> BloomCascade:
    """Build a cascade for the ``key`` column of ``listed_keys`` against the ``keys`` arrays of ``universe``.

    Keys must be non-null. The universe is scanned but not shuffled: only keys that pass the first filter
    are processed further. The cascade uses a few bytes per listed key, and a ValueError is raised if it
    would exceed ``max_bytes``.
    """
    spark, levels = listed_keys.sparkSession, []
    with corpus_job(spark):
        included, excluded = materialize(listed_keys.select("key").distinct()), universe
        n_universe = universe.agg(F.sum(F.size("keys"))).first()[0] or 1
        while n_included := included.count():
            fpp = (
                _LATER_LEVEL_FPP
                if levels
                else min(n_included / n_universe, _LATER_LEVEL_FPP)
            )
            n_hashes = math.ceil(-math.log2(fpp))
            n_words = math.ceil(n_included * n_hashes / math.log(2) / 64)
            if BloomCascade(tuple(levels)).n_bytes + 8 * n_words > max_bytes:
                raise ValueError(
                    f"The cascade needs more than {max_bytes} bytes. Split the list or raise the limit."
                )
            levels.append(_build_filter(included, len(levels), n_hashes, n_words))
            matched_key = F.explode(
                filter_listed_keys(spark, BloomCascade((levels[-1],)), "keys")
            ).alias("key")
            false_positives = (
                excluded.select(matched_key)
                .distinct()
                .join(included, "key", "left_anti")
            )
            included, excluded = materialize(false_positives), included.select(
                F.array("key").alias("keys")
            )
    return BloomCascade(tuple(levels))


def _bit_positions(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys, once per hash function."""
    digests = b"".join(
        xxhash.xxh3_128_digest(key, seed)
        for key in keys.cast(pa.large_binary()).to_pylist()
    )
    hashes, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    for _ in range(n_hashes):
        yield (hashes % np.uint64(n_words)).astype(np.int64), np.int64(1) << (
            hashes >> np.uint64(58)
        ).astype(np.int64)
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + step


def _build_filter(
    keys: DataFrame, seed: int, n_hashes: int, n_words: int
) -> BloomFilter:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, bit_masks in _bit_positions(
                batch["key"], seed, n_hashes, n_words
            ):
                yield pa.record_batch({"word": word_indices, "bits": bit_masks})

    merged = (
        keys.mapInArrow(hash_batches, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return BloomFilter(seed, n_hashes, words)
