"""Byte-pair encoding and decoding, with text that is duplicated across documents encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so a passage
is split the same way wherever it occurs. Duplicate chunks are encoded once, and their tokens are joined back to
the documents that contain them. A boundary may fall inside a word, so each one is then repaired by re-encoding
a growing window around it until the new tokens match the existing ones at both ends.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training code memory-maps.
"""

import re
import string
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import (
    Store,
    StoredTable,
    materialize,
    make_text_udf,
    workspace,
)
from martwright.llm.texts import (
    encode_utf8,
    list_array,
    mix64,
    lengths_to_offsets,
    struct_array,
)
from martwright.operators.joins import lookup

TOKEN_TYPE = np.dtype("<u4")
MIN_CHUNK_BYTES = 64
MAX_CACHED_WORDS = 340_000

# Random value for each byte in the gear hash, whose window is the last 32 bytes.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_INITIAL_WINDOW_RADIUS = 8
_WORD_END = re.compile(rb"(?<=\S)\s")
_LAST_WORD_END = re.compile(rb".*\S(?=\s)", re.DOTALL)


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    chunk_bytes: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``n_tokens`` and the packed ``ids`` of its full text.

    The ids match those of the ``tokenizers`` library for that file, without added special tokens, truncation or
    padding. If ``decode`` is set, a ``decoded`` column holds the same text that :func:`decode_tokens` returns.
    ``chunk_bytes`` is the target chunk size and does not affect the result.

    Null text is treated as empty and has no tokens. Rows with null or duplicate ids, and duplicate rows, are
    encoded like any others. Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    definition = _broadcast_tokenizer(spark, tokenizer_file)
    texts = documents.selectExpr(
        "doc_id",
        "binary(make_valid_utf8(text)) AS text",
        "xxhash64(doc_id, text) AS holder",
    )
    with workspace(spark, "chunks") as store:
        shared_chunks = _encode_repeated_chunks(texts, definition, chunk_bytes, store)

    if shared_chunks.fits_broadcast:
        # Only texts that contain a shared chunk need to be shuffled.
        join_keys = shared_chunks.as_keys().select("holder")
        matched = texts.join(join_keys, "holder", "semi").join(
            shared_chunks.rows, "holder"
        )
        joined = matched.unionByName(
            texts.join(join_keys, "holder", "anti"), allowMissingColumns=True
        )
    else:
        joined = texts.join(shared_chunks.rows, "holder", "left")

    return_type = "struct<n_tokens: long, ids: binary" + (
        ", decoded: string>" if decode else ">"
    )
    assemble_udf = make_text_udf(
        spark, partial(_assemble_documents, definition, decode), return_type
    )
    return joined.select(
        "doc_id", assemble_udf("text", "chunks").alias("tokens")
    ).select("doc_id", "tokens.*")


def decode_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` text column, including special tokens.

    Null and empty ids decode to an empty string, and out-of-vocabulary ids are skipped. An existing
    ``decoded`` column is replaced.
    """
    definition = _broadcast_tokenizer(df.sparkSession, tokenizer_file)
    decode_udf = make_text_udf(
        df.sparkSession,
        lambda ids: _get_codec(definition.value).decode(encode_utf8(ids)),
        "string",
    )
    return df.withColumn("decoded", decode_udf("ids"))


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _encode_repeated_chunks(
    texts: DataFrame, definition: Broadcast, chunk_bytes: int, store: Store
) -> StoredTable:
    """Encode duplicate ``chunks`` once and list them in order, with token ids, per document hash (``holder``)."""
    spark = texts.sparkSession
    chunk_type = "struct<start: int, end: int, fingerprint: binary>"
    split_udf = make_text_udf(
        spark, partial(_split_into_chunks, chunk_bytes), f"array<{chunk_type}>"
    )
    chunks = store(
        texts.select("holder", split_udf("text").alias("chunks")).selectExpr(
            "holder", "inline(chunks)"
        )
    ).rows
    duplicates = (
        chunks.groupBy("fingerprint")
        .agg(*aliased_columns(uses="count(*)", owner="min(holder)"))
        .filter("uses > 1")
    )
    occurrences = store(
        lookup(
            chunks, store(duplicates).rows, "fingerprint", "inner", spread_by=["holder"]
        )
    ).rows

    source_spans = occurrences.filter("holder = owner").groupBy("holder", "fingerprint")
    source_spans = store(
        source_spans.agg(*aliased_columns(start="min(start)", end="min(end)")).drop(
            "fingerprint"
        )
    )
    source_texts = texts.join(
        source_spans.as_keys().select("holder"), "holder", "semi"
    ).dropDuplicates(["holder"])
    chunk_texts = source_texts.join(source_spans.rows, "holder").selectExpr(
        "substring(text, start + 1, end - start) AS piece"
    )
    encode_udf = make_text_udf(
        spark, partial(_encode_chunks, definition), "fingerprint binary, ids binary"
    )
    tokens = store(
        chunk_texts.select(encode_udf("piece").alias("chunk")).select("chunk.*")
    ).rows

    by_document = lookup(
        occurrences, tokens, "fingerprint", "inner", spread_by=["holder"]
    ).groupBy("holder")
    chunk_lists = by_document.agg(
        *aliased_columns(
            chunks="sort_array(collect_set(struct(start, end, fingerprint, ids)))"
        )
    )
    return materialize(chunk_lists, "shared-chunks")


def _split_into_chunks(chunk_bytes: int, column: pa.Array) -> pa.Array:
    texts = encode_utf8(column)
    buffer = b"".join(texts)
    data = np.frombuffer(buffer, np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])

    rolling_hashes = _GEAR.take(data)
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << np.uint32(shift)
    candidates = np.flatnonzero(rolling_hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    is_char_start = data[candidates] & 0xC0 != 0x80
    boundaries = np.union1d(candidates[is_char_start], offsets)
    # Measure from the previous candidate, accepted or not, so that a boundary never depends on distant text.
    boundaries = np.union1d(
        boundaries[1:][np.diff(boundaries) >= MIN_CHUNK_BYTES], offsets
    )

    list_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    fingerprints = [
        xxhash.xxh3_128_digest(buffer[start:end])
        for start, end in pairwise(boundaries.tolist())
    ]
    chunks = struct_array(
        start=(boundaries[:-1] - text_starts).astype(np.int32),
        end=(boundaries[1:] - text_starts).astype(np.int32),
        fingerprint=pa.array(fingerprints, pa.binary()),
    )
    return list_array(list_offsets, chunks)


def _encode_chunks(definition: Broadcast, column: pa.Array) -> pa.Array:
    chunks = encode_utf8(column)
    return struct_array(
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary()),
        ids=pa.array(map(_get_codec(definition.value).encode, chunks), pa.binary()),
    )


def _assemble_documents(
    definition: Broadcast, decode: bool, texts: pa.Array, chunks: pa.Array
) -> pa.Array:
    codec = _get_codec(definition.value)
    ids = [
        _encode_with_known_chunks(codec.encode, text, known or ())
        for text, known in zip(encode_utf8(texts), chunks.to_pylist())
    ]
    return struct_array(
        n_tokens=pa.array(
            [len(packed) // TOKEN_TYPE.itemsize for packed in ids], pa.int64()
        ),
        ids=pa.array(ids, pa.binary()),
        **({"decoded": codec.decode(ids)} if decode else {}),
    )


def _encode_with_known_chunks(
    encode: Callable[[bytes], bytes], text: bytes, known_chunks: Iterable[dict]
) -> bytes:
    """Encode a text, reusing the token ids of its known chunks and encoding the gaps between them."""
    ids, offset = bytearray(), 0
    for chunk in known_chunks:
        start, end = chunk["start"], chunk["end"]
        # The join key (holder) is a hash, so a collision could attach a chunk from another text.
        if (
            start < offset
            or xxhash.xxh3_128_digest(text[start:end]) != chunk["fingerprint"]
        ):
            continue
        append_with_boundary_repair(
            encode, ids, encode(text[offset:start]), text, offset, start
        )
        append_with_boundary_repair(encode, ids, chunk["ids"], text, start, end)
        offset = end
    append_with_boundary_repair(
        encode, ids, encode(text[offset:]), text, offset, len(text)
    )
    return bytes(ids)


def append_with_boundary_repair(
    encode: Callable[[bytes], bytes],
    ids: bytearray,
    next_ids: bytes,
    text: bytes,
    boundary: int,
    end: int,
) -> None:
    """Extend the ``ids`` of ``text[:boundary]`` in place with the ``next_ids`` of ``text[boundary:end]``.

    So that the result is the encoding of ``text[:end]``, a window of whole words around the boundary is
    re-encoded. It is accepted if encoding its halves separately reproduces the existing tokens, and encoding them
    together leaves the outermost tokens unchanged. Otherwise it doubles, at worst until it covers the whole text.
    """
    if boundary in (0, end):
        ids += next_ids
        return
    token_size = TOKEN_TYPE.itemsize
    radius = _INITIAL_WINDOW_RADIUS
    while True:
        before = _LAST_WORD_END.match(text, 0, max(0, boundary - radius))
        after = _WORD_END.search(text, boundary + radius, end)
        low = before.end() if before else 0
        high = after.start() if after else end
        left = encode(text[low:boundary])
        right = encode(text[boundary:high])
        window = encode(text[low:high])
        left_matches = (
            low == 0 or ids.endswith(left) and window[:token_size] == left[:token_size]
        )
        right_matches = (
            high == end
            or next_ids.startswith(right)
            and window[-token_size:] == right[-token_size:]
        )
        if left_matches and right_matches:
            ids[len(ids) - len(left) :] = window + next_ids[len(right) :]
            return
        radius *= 2


class _WordCache(dict):
    """A bounded cache of token ids by word, cleared when full."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MIN_CHUNK_BYTES:
            self[word] = ids
        return ids


class Codec:
    """A tokenizer that works on UTF-8 bytes and packed ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently.
        encodes_per_word = getattr(
            self._model, "end_of_word_suffix", None
        ) and not self._whole(b" \t\n\v\f\r")
        self._words = (
            _WordCache(self._word if self._leaves_letters_alone() else self._whole)
            if encodes_per_word
            else None
        )
        max_id = max(self._tokenizer.get_vocab().values())
        self._tokens = pa.array(
            [*map(self._tokenizer.id_to_token, range(max_id + 1)), None], pa.string()
        )

    def encode(self, text: bytes) -> bytes:
        if self._words is None:
            return self._whole(text)
        return b"".join(map(self._words.__getitem__, text.split()))

    def decode(self, rows: list[bytes]) -> pa.Array:
        ids = np.frombuffer(b"".join(rows), TOKEN_TYPE)
        offsets = lengths_to_offsets([len(row) // TOKEN_TYPE.itemsize for row in rows])
        if self._tokenizer.decoder is None:
            # Without a decoder the library joins tokens with spaces, which Arrow does many times faster.
            tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
            if not tokens.null_count:
                return pc.binary_join(list_array(offsets, tokens), " ")
        id_lists = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [
                self._tokenizer.decode(row, skip_special_tokens=False)
                for row in id_lists
            ],
            pa.string(),
        )

    def _leaves_letters_alone(self) -> bool:
        """Return whether lowercase ASCII words reach the model unchanged."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        alphabet = string.ascii_lowercase.encode() * 3
        return not any(
            token.content.isalpha() for token in added_tokens
        ) and self._word(alphabet) == self._whole(alphabet)

    def _word(self, word: bytes) -> bytes:
        """Encode a word. Lowercase ASCII skips normalization and pre-tokenization, which dominate the runtime."""
        if not (word.isalpha() and word.islower()):
            return self._whole(word)
        return _pack_ids([token.id for token in self._model.tokenize(word.decode())])

    def _whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the codec, cached per Python worker and reused across tasks."""
    return Codec(definition)
