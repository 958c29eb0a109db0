"""Shared utilities for byte-level BPE tokenizers: the byte alphabet, the split pattern and pre-tokenization."""

import os

import numpy as np
import pyarrow as pa

from logstrata.llm.arrays import binary_array, flatten_bytes

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> str:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100 up."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in visible_bytes else next(substitutes)) for byte in range(256)
    )


def pretokenize_distinct(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into independently tokenizable pieces and deduplicate them, so each is tokenized only once.

    Returns the distinct pieces, the dictionary index of each piece in text order, and each text's offset into those
    indices. A piece is one or more complete matches of the split pattern. Texts are split only where two adjacent bytes
    guarantee a match boundary: after a run of ASCII letters, and around the last whitespace before a visible character.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = (data == 0x20) | (data - 0x09 < 5)
    is_visible = data > 0x20
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_last_space = is_space[:-1] & is_visible[1:]
    is_last_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= is_last_space
    # A space attaches to the next piece; any other whitespace character becomes its own piece.
    is_boundary[1:-1] |= is_last_space & (data[:-1] != 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = binary_array(data, boundaries, pa.string()).dictionary_encode()
    return (
        pieces.dictionary,
        pieces.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
