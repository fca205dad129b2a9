"""Bloom filter cascades: exact set membership within a known universe of keys (Larisch et al. 2017).

The first filter holds the member keys, the second holds the first filter's false positives in the universe,
the third holds the member keys that the second accepts, and so on until a filter has no false positives. A key
is a member if an odd number of filters accept it before one rejects it.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Batches, StoredTable, map_batches, workspace
from martwright.llm.texts import encode_utf8, mix64


@dataclass(frozen=True)
class BloomLayout:
    """The mapping from key hashes to bit positions for one level of the cascade."""

    level: int
    words: int
    probes: int

    def bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit word index and the bit mask for each key and probe."""
        seeds = mix64(
            np.arange(1, self.probes + 1, dtype=np.uint64) + np.uint64(self.level << 32)
        )
        positions = mix64(mix64(hashes[:, :1] + seeds) ^ hashes[:, 1:]) % np.uint64(
            64 * self.words
        )
        return (positions >> np.uint64(6)).view(np.int64), np.uint64(1) << (
            positions & np.uint64(63)
        )


@dataclass(frozen=True)
class BloomFilter:
    shape: BloomLayout
    words: np.ndarray

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = self.shape.bits(hashes)
        return (self.words[word_indices] & masks != 0).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member. Keys outside the universe may give false positives."""
        encoded = keys.dictionary_encode()
        hashes = _hash_keys(encoded.dictionary)
        is_member = np.zeros(len(hashes), bool)
        candidates = np.arange(len(hashes))
        for level in self.levels:
            candidates = candidates[level.accepts(hashes[candidates])]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]


def build_cascade(
    members: DataFrame, universe: DataFrame, bits_per_key: int
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs need a non-null string column ``key``; duplicates are allowed. The universe is scanned once, and
    only the keys that the first filter accepts are shuffled. The cascade uses ``bits_per_key`` bits
    for each member key and for each false positive at any level.
    """
    levels = []
    with workspace(members.sparkSession, "cascade") as store:
        included, excluded = store(members.select("key").distinct()), universe.select(
            "key"
        )
        while included.count:
            levels.append(_build_bloom_filter(included, len(levels), bits_per_key))
            broadcast_filter = members.sparkSession.sparkContext.broadcast(levels[-1])
            accepted = map_batches(
                excluded, partial(_filter_accepted_keys, broadcast_filter), "key string"
            ).distinct()
            included, excluded = (
                store(accepted.join(included.rows, "key", "anti")),
                included.rows,
            )
            broadcast_filter.destroy()
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys: StoredTable, level: int, bits_per_key: int
) -> BloomFilter:
    shape = BloomLayout(
        level,
        math.ceil(keys.count * bits_per_key / 64),
        max(1, round(bits_per_key * math.log(2))),
    )
    partial_words = map_batches(
        keys.rows, partial(_set_bits, shape), "place long, bits long"
    )
    merged_words = (
        partial_words.groupBy("place")
        .agg(*aliased_columns(bits="bit_or(bits)"))
        .toArrow()
    )
    words = np.zeros(shape.words, np.int64)
    words[merged_words["place"].to_numpy()] = merged_words["bits"].to_numpy()
    return BloomFilter(shape, words.view(np.uint64))


def _set_bits(shape: BloomLayout, batches: Batches) -> Batches:
    words = np.zeros(shape.words, np.uint64)
    for batch in batches:
        np.bitwise_or.at(words, *shape.bits(_hash_keys(batch["key"])))
    word_indices = np.flatnonzero(words)
    yield pa.record_batch(
        {"place": word_indices, "bits": words[word_indices].view(np.int64)}
    )


def _filter_accepted_keys(shared: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        keys = batch["key"].unique()
        yield pa.record_batch(
            {"key": keys.filter(shared.value.accepts(_hash_keys(keys)))}
        )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each key as two uint64 columns."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, encode_utf8(keys))), np.uint64
    ).reshape(-1, 2)
