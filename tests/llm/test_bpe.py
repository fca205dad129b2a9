import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import runtime
from martwright.llm.bpe import (
    TOKEN_TYPE,
    append_with_boundary_repair,
    decode_tokens,
    encode_documents,
)
from martwright.llm.queries import tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, prose
from tests.support import assert_rows, make_df

# Synthetic strings that tokenizers treat specially, to be concatenated in any order.
EDGE_CASE_STRINGS = [
    "it's",
    "'ll",
    "ΟΔΟΣ",
    "İ",
    "é",
    "́",
    "<|endoftext|>",
    "😀",
    "漢字",
    "1234",
    "?!",
    "\x1c",
    "\x00",
]
SEPARATORS = ["", "", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\xa0", " ", "\x85"]


def make_edge_case_text(rng: random.Random, count: int) -> str:
    return "".join(
        rng.choice([*EDGE_CASE_STRINGS, prose(rng, 2)]) + rng.choice(SEPARATORS)
        for _ in range(count)
    )


def encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
    ).tobytes()


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.path.dirname(tokenizer_path()), request.param)


def test_encode_and_decode_match_tokenizers_library(spark, tokenizer_file):
    rng = random.Random(10)
    passage = make_edge_case_text(rng, 900)
    article = prose(rng, 900)
    unspaced_text = "".join(prose(rng, 900).split())
    texts = [
        None,
        "",
        " \n",
        article,
        article,
        replace_random_words(rng, article, 4),
        unspaced_text,
        f"a{unspaced_text}",
        "la " * 40_000,
    ]
    texts += [
        make_edge_case_text(rng, 30)
        + passage[rng.randrange(900) :]
        + make_edge_case_text(rng, 9)
        for _ in range(12)
    ]
    rows = [*enumerate(texts), (3, article), (3, passage), (None, passage)]

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = np.frombuffer(encode_to_bytes(tokenizer, text or ""), TOKEN_TYPE)
        expected.append(
            (
                doc_id,
                len(ids),
                ids.tobytes(),
                tokenizer.decode(ids.tolist(), skip_special_tokens=False),
            )
        )
    documents_df = make_df(spark, f"{DOCUMENTS_SCHEMA}, chunks int, holder int", rows)
    tokens_df = encode_documents(
        documents_df, tokenizer_file, chunk_bytes=64, decode=True
    )
    assert_rows(tokens_df, expected)
    assert_rows(decode_tokens(tokens_df, tokenizer_file), expected)


def test_repairs_chunk_boundary_at_every_offset(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = make_edge_case_text(random.Random(11), 80)
    for offset in range(len(text) + 1):
        ids = bytearray(encode_to_bytes(tokenizer, text[:offset]))
        suffix_ids = encode_to_bytes(tokenizer, text[offset:])
        end_offsets = len(text[:offset].encode()), len(text.encode())
        append_with_boundary_repair(
            lambda chunk: encode_to_bytes(tokenizer, chunk.decode()),
            ids,
            suffix_ids,
            text.encode(),
            *end_offsets,
        )
        assert ids == encode_to_bytes(tokenizer, text)


def test_encoding_is_unchanged_when_shared_chunks_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    rows = list(enumerate([prose(random.Random(12), 200)] * 2 + ["alone"]))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokens_df = encode_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), tokenizer_path()
    )
    assert_rows(
        tokens_df.drop("n_tokens"),
        [(doc_id, encode_to_bytes(tokenizer, text)) for doc_id, text in rows],
    )


def test_decode_ignores_missing_and_unknown_ids(spark):
    tokens_df = make_df(
        spark,
        "ids binary",
        [(None,), (b"",), (np.array([0, 10**6, 1], TOKEN_TYPE).tobytes(),)],
    )
    assert_rows(
        decode_tokens(tokens_df, tokenizer_path()).select("decoded"),
        [("",), ("",), ('! "',)],
    )


def test_empty_input_returns_no_tokens(spark):
    assert_rows(
        encode_documents(make_df(spark, DOCUMENTS_SCHEMA, []), tokenizer_path()), []
    )
