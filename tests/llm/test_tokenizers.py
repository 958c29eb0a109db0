"""Test token counts and IDs against the reference libraries, Hugging Face tokenizers and tiktoken."""

import base64
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logstrata.llm.byte_bpe import OUTPUTS, decode, encode, load_ranks
from logstrata.llm.pieces import SPLIT_PATTERN, pretokenize_distinct, tokenizer_file
from logstrata.llm.queries import MERGES_FILE, RANKS_FILE
from logstrata.llm.token_counts import MergeTable, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x00\x85\xa0 　'''sStdlmé1²,.!|«—日🙂",
    "the",
    "re",
    "ll",
    "aaa",
    "<|endoftext|>",
]
TEXT_LISTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join))


def corpus() -> list:
    rng = Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=size % 40)) for size in range(300)]
    long_word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        long_word,
        "=" * 3001,
        prose(1, 60_000, "de"),
    ]


@pytest.fixture(scope="module")
def merges() -> MergeTable:
    return MergeTable(tokenizer_file(MERGES_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(MERGES_FILE))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_ranks(tokenizer_file(RANKS_FILE))


@settings(deadline=None, database=None, max_examples=300)
@given(TEXT_LISTS)
def test_pretokenization_preserves_regex_splits(texts):
    pieces, piece_indices, offsets = pretokenize_distinct(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        text_pieces = pieces.take(piece_indices[start:stop]).to_pylist()
        assert [
            m for piece in text_pieces for m in regex.findall(SPLIT_PATTERN, piece)
        ] == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, database=None)
@given(TEXT_LISTS | st.lists(st.text()))
def test_merge_table_counts_match_reference_tokenizer(merges, library, texts):
    assert merges.count(pa.array(texts, pa.string())).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_tokens_for_every_row(spark, merges, library):
    texts = corpus()
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_rows_equal(
        count_tokens(
            with_conflicting_columns(documents(spark, texts, doc_id=doc_ids)), merges
        ),
        expected,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_ids_offsets_and_decoded_bytes(spark, name):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = load_ranks(tokenizer_file(name))
    texts = corpus()

    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = reference_encoding.encode_ordinary(text)
        offsets = [
            {"start": start, "end": end}
            for start, end in tokenizer.encode(text).offsets
        ]
        return (
            doc_id,
            len(token_ids),
            token_ids,
            np.array(token_ids, "<u4").tobytes(),
            offsets,
            text.encode(),
        )

    doc_ids = [None, 1, 1, *range(3, len(texts))]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts, doc_id=doc_ids)),
        tokenizer,
        list(OUTPUTS),
    )
    assert_rows_equal(
        encoded_df,
        [
            build_expected_row(doc_id, text or "")
            for doc_id, text in zip(doc_ids, texts)
        ],
    )
    assert_rows_equal(
        decode(encoded_df, tokenizer).select("doc_id", "text"),
        zip(doc_ids, (text or "" for text in texts)),
    )


def test_decode_handles_truncated_characters_and_unknown_ids(spark, tokenizer):
    token_ids = tokenizer.encode("a🙂").ids
    cases = [
        (token_ids, "a🙂"),
        (token_ids[:-1], "a�"),
        ([None, -1, 10**9], "���"),
        ([], ""),
        (None, ""),
    ]
    input_df = spark.createDataFrame(
        cases, "token_ids array<int>, kept string"
    ).selectExpr("*", "'mine' AS text")
    decoded_df = decode(input_df, tokenizer, keep=["kept", "text"])
    assert len(token_ids) > 2 and decoded_df.columns == ["kept", "decoded", "text"]
    assert all(row.text == row.kept for row in decoded_df.collect())


def test_invalid_utf8_becomes_replacement_character(spark, merges, tokenizer):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff' AS STRING) AS text")
    assert tuple(count_tokens(docs, merges).first()) == (
        1,
        2,
        len(tokenizer.encode("a�")),
    )
    assert encode(docs, tokenizer, ["decoded"]).first().decoded == "a�".encode()
