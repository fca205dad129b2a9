"""Vectorized text utilities on flat NumPy arrays, for use on executors. Null texts are treated as empty strings."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows whose texts start in the same ``SLICE_BYTES`` chunk."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts to strings. Malformed UTF-8, which Spark allows, becomes the replacement character."""
    return [text.decode(errors="replace") for text in encode_utf8(texts)]


def code_points(texts: pa.Array, padding: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and start offsets, with ``padding`` newlines after each text."""
    padded = [text + "\n" * padding for text in decode_utf8(texts)]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in padded])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the start offset of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` values starting at each position, zero-padding past the end."""
    combined = hashes.astype(np.uint64)
    for offset in range(1, window_size):
        combined *= HASH_MULTIPLIER_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def all_unicode_chars() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables with NumPy string functions."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_case_table() -> np.ndarray:
    """Return a lookup table mapping each code point to the first code point of its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(np.strings.isupper(all_unicode_chars()))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
