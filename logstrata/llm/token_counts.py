"""Vectorized token counting for byte-level BPE vocabularies.

A batch's pre-tokens are stored as one ragged array of symbols. Each iteration merges the lowest-ranked pair in every
sequence at once. A sequence is finished when it has no mergeable pairs, and its remaining symbols are its tokens.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from logstrata.llm.arrays import (
    Batches,
    list_offsets,
    lengths_to_offsets,
    chunk_bounds,
    row_sums,
    run_offsets,
    rebatch_by_text_size,
)
from logstrata.llm.corpus import select_id_and_text
from logstrata.llm.pieces import byte_alphabet, pretokenize_distinct

_TEXT_BYTES = 8 * 2**20
_PIECE_BYTES = 2**18


class MergeTable:
    """Ranked BPE merges from a ``tokenizers`` JSON file, stored as sorted arrays. The file is read on the driver."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._width = max(vocab.values()) + 1
        self._no_rank = len(merges)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pairs = np.array(
            [
                *(vocab[left] * self._width + vocab[right] for left, right in merges),
                self._width**2,
            ]
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._symbol_of = np.zeros(0x200, np.int32)
        self._symbol_of[[ord(char) for char in byte_alphabet()]] = [
            vocab[char] for char in byte_alphabet()
        ]
        boundary_pairs = np.array(
            [(ord(left[-1]), ord(right[0])) for left, right in merges], np.int64
        ).reshape(-1, 2)
        self._may_join = np.zeros((0x200, 0x200), bool)
        self._may_join[tuple(boundary_pairs.T)] = True
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special)
        return (
            row_sums(self._count_ordinary(parts.flatten()) + 1, list_offsets(parts)) - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, piece_indices, offsets = pretokenize_distinct(texts)
        counts = np.zeros(len(pieces), np.int64)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for start, stop in chunk_bounds(
            lengths_to_offsets(pc.binary_length(pieces).to_numpy()), _PIECE_BYTES
        ):
            pre_tokens, piece_offsets = [], [0]
            for piece in pieces[start:stop].to_numpy(zero_copy_only=False):
                pre_tokens += [pre_token for pre_token, _ in pre_tokenize(piece)]
                piece_offsets.append(len(pre_tokens))
            counts[start:stop] = row_sums(
                self._count_pre_tokens(pre_tokens), np.array(piece_offsets)
            )
        return row_sums(counts[piece_indices], offsets)

    def _count_pre_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        """Count tokens per pre-token, first splitting between bytes that no merge can join to shorten long sequences."""
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        is_boundary = np.concatenate(
            [[True], ~self._may_join[code_points[:-1], code_points[1:]], [True]]
        )
        is_boundary[offsets] = True
        sequence_offsets = np.flatnonzero(is_boundary)
        token_counts = self._survivors(
            self._symbol_of[code_points], np.diff(sequence_offsets)
        )
        return row_sums(token_counts, np.searchsorted(sequence_offsets, offsets))

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges until none remain and return the token count of each sequence."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        # ranks[i] is the merge rank of the pair starting at symbol i.
        ranks = self._rank_at(symbols, np.arange(len(symbols)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_rank
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = -1

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pair_starts + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                can_merge
            ]
            token_counts[active] = lengths
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions, merged_positions - 1])
            ranks[stale_positions] = self._rank_at(symbols, stale_positions)
        return token_counts

    def _rank_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) * self._width + symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )


def count_tokens(docs: DataFrame, merge_table: MergeTable) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids, without a shuffle.

    Texts are never truncated. No special tokens are added, but any that appear in the text count as one token each.
    Null text is treated as empty, and invalid UTF-8 bytes are tokenized as U+FFFD. Other columns are ignored, and
    empty input returns no rows.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(merge_table.count(batch["text"]))
            )

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    texts = select_id_and_text(docs).select(
        "doc_id", n_bytes, F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other pair starting with the leftmost."""
    runs = run_offsets(starts - np.arange(len(starts)))
    return starts[
        (np.arange(len(starts)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
