"""Byte-level BPE encoding and decoding.

A ranks file is converted to a ``tokenizers`` model, which represents each byte as one character. Tasks encode each
distinct piece of an Arrow batch once and reassemble the IDs in text order. Decoding maps the vocabulary back to bytes
and concatenates them before converting to text, because a token may contain only part of a character.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from logstrata.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    list_offsets,
    lengths_to_offsets,
    chunk_bounds,
    row_sums,
    rebatch_by_text_size,
)
from logstrata.llm.corpus import text_or_empty
from logstrata.llm.pieces import byte_alphabet, pretokenize_distinct

OUTPUTS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start:int, end:int>>",
    "decoded": "binary",
}

_TEXT_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**13
_TOKENS_PER_BATCH = 2**18


def load_ranks(path: str) -> Tokenizer:
    """Build a tokenizer without special tokens from a ranks file read on the submitting machine.

    Each line holds a token's base64-encoded bytes and its rank, which is also its ID. Adjacent tokens merge if their
    concatenation has a rank, lowest rank first. Texts are pre-tokenized with ``pieces.SPLIT_PATTERN``.
    """
    alphabet = byte_alphabet()
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, rank in entries
    }
    if not ranks.keys() >= set(alphabet):
        raise ValueError(f"{path} lacks a rank for some single bytes")
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    outputs: Sequence[str] = ("token_ids",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode every row, including duplicates, returning the ``keep`` columns, ``n_tokens`` and requested ``outputs``.

    ``packed_ids`` holds the IDs as little-endian uint32, the format training data loaders read. ``offsets`` holds each
    token's character span; tokens that share a character all include it. ``decoded`` holds the bytes the IDs decode
    to, so a round trip can be verified without a second pass.

    Texts are never truncated and no shuffle is needed. Null text is treated as empty, and invalid UTF-8 is encoded as
    U+FFFD. An output column replaces a ``keep`` column of the same name. Empty input returns no rows.
    """
    output_types = {"n_tokens": "bigint", **{name: OUTPUTS[name] for name in outputs}}
    keep = [name for name in keep if name not in output_types]
    texts = docs.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _token_bytes(tokenizer))
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        model, vocabulary = tokenizer_broadcast.value
        column_builders = {
            "n_tokens": lambda ids: ids.value_lengths().cast(pa.int64()),
            "token_ids": lambda ids: ids,
            "packed_ids": _pack_token_ids,
            "offsets": lambda ids: _character_offsets(ids, vocabulary),
            "decoded": lambda ids: _decode_to_bytes(ids, vocabulary),
        }
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
            for start, ids in _encode_texts(batch["text"], model, vocabulary):
                columns = {name: column_builders[name](ids) for name in output_types}
                yield pa.record_batch(
                    {"kept": batch["kept"].slice(start, len(ids)), **columns}
                )

    schema = texts.select(
        "kept",
        *[
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in output_types.items()
        ],
    ).schema
    return texts.mapInArrow(encode_batches, schema).select("kept.*", *output_types)


def decode(
    tokens: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns, the exact ``decoded`` bytes and their ``text``.

    Characters split across tokens are reassembled. If the IDs start or end mid-character, as a slice of a longer
    sequence may, ``text`` has U+FFFD there. Null and unknown IDs also decode to U+FFFD. A null list is treated as empty.
    """
    keep = [name for name in keep if name not in ("decoded", "text")]
    input_df = tokens.select(
        F.struct(*keep).alias("kept"), F.col("token_ids").cast("array<bigint>")
    )
    vocabulary_broadcast = tokens.sparkSession.sparkContext.broadcast(
        _token_bytes(tokenizer)
    )

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_bounds(
                list_offsets(batch["token_ids"]), _TOKENS_PER_BATCH
            ):
                decoded = _decode_to_bytes(
                    batch["token_ids"][start:stop], vocabulary_broadcast.value
                )
                yield pa.record_batch(
                    {"kept": batch["kept"][start:stop], "decoded": decoded}
                )

    decoded = input_df.mapInArrow(
        decode_batches, input_df.select("kept", F.lit(b"").alias("decoded")).schema
    )
    return decoded.select(
        "kept.*",
        "decoded",
        F.make_valid_utf8(F.col("decoded").cast("string")).alias("text"),
    )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return token bytes indexed by ID, with a final entry for unknown IDs."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_alphabet())
    }
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            id_to_bytes.get(token_id, "�".encode())
            for token_id in range(max(id_to_bytes) + 2)
        ],
        pa.binary(),
    )


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, vocabulary: pa.Array
) -> Iterator[tuple[int, pa.ListArray]]:
    """Encode texts in chunks, yielding each chunk's starting row index and token IDs."""
    pieces, piece_indices, offsets = pretokenize_distinct(texts)
    _, piece_offsets = flatten_bytes(pieces)
    id_chunks = [np.empty(0, np.int32)]
    for start, stop in chunk_bounds(piece_offsets, _BYTES_PER_CALL):
        words = pieces[start:stop].to_numpy(zero_copy_only=False).tolist()
        id_chunks.append(
            np.array(
                tokenizer.encode(
                    words, is_pretokenized=True, add_special_tokens=False
                ).ids,
                np.int32,
            )
        )
    ids = np.concatenate(id_chunks)
    # Tokens cover the pieces' bytes without gaps or overlap, so cumulative token lengths locate each piece's first ID.
    bounds = np.searchsorted(
        lengths_to_offsets(pc.binary_length(vocabulary).to_numpy()[ids]), piece_offsets
    )
    ids_by_piece = list_array(ids, bounds)
    for start, stop in chunk_bounds(offsets, _TOKENS_PER_BATCH):
        ordered_ids, id_offsets = flatten_values(
            ids_by_piece.take(piece_indices[offsets[start] : offsets[stop]])
        )
        yield start, list_array(
            ordered_ids, id_offsets[offsets[start : stop + 1] - offsets[start]]
        )


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_values(token_ids)
    return binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)


def _decode_to_bytes(token_ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary) - 1
    data, byte_offsets = flatten_bytes(
        vocabulary.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return binary_array(data, byte_offsets[list_offsets(token_ids)])


def _character_offsets(token_ids: pa.ListArray, vocabulary: pa.Array) -> pa.ListArray:
    ids, offsets = flatten_values(token_ids)
    data, byte_offsets = flatten_bytes(vocabulary)
    is_continuation = data & 0xC0 == 0x80
    char_offsets = lengths_to_offsets(row_sums(~is_continuation, byte_offsets)[ids])
    text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
    starts = char_offsets[:-1] - text_starts - is_continuation[byte_offsets[ids]]
    ends = char_offsets[1:] - text_starts
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(spans, offsets)
