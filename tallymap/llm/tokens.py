"""Tokenization of Arrow batches with a published byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallymap.errors import InputError
from tallymap.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_raw_bytes,
    to_raw_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that GPT-2 style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging takes quadratic time, so longer text without a word break is tokenized in slices of this length.
MAX_WORD_LENGTH = 4096

# Bytes that cannot start a UTF-8 whitespace character. The pattern always splits before a space followed by one.
_IS_WORD_START = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


@dataclass
class Tokenizer:
    """BPE tokenizer whose vocabulary is serialized with each task, so executors do not need the rank file."""

    rank_lines: bytes

    @cached_property
    def end_of_text(self) -> int:
        """The token id appended to every text, which is the first id after the vocabulary."""
        return len(self.rank_lines.splitlines())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_lines.splitlines())
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [len(token) for token in sorted(self._ranks, key=self._ranks.get)]
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding. No special tokens are registered, so their names are encoded as ordinary text."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in a single call, then split the tokens per word by byte offset."""
        data, offsets = to_raw_bytes(words)
        tokens = self.encoding.encode_to_numpy(data.tobytes().decode()).astype(np.int32)
        return to_list_array(
            tokens,
            np.searchsorted(lengths_to_offsets(self._token_bytes[tokens]), offsets),
        )

    def _encode_alone(self, text: str) -> list[int]:
        slices = (
            text[start : start + MAX_WORD_LENGTH]
            for start in range(0, len(text), MAX_WORD_LENGTH)
        )
        return [
            token
            for text_slice in slices
            for token in self.encoding.encode_ordinary(text_slice)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat token array and per-text offsets, appending `end_of_text` to each text.

        Texts are split into words at pre-tokenization boundaries, and each distinct word is encoded once.
        """
        data, offsets = to_raw_bytes(texts)
        split_points = np.flatnonzero(
            (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]]
        )
        split_points = split_points[~np.isin(split_points + 1, offsets)]
        words_before = np.searchsorted(split_points, offsets)
        chunk_offsets = np.insert(split_points, words_before, offsets)
        first_chunks = words_before + np.arange(len(offsets))
        chunks = from_raw_bytes(pa.string(), data, chunk_offsets)

        is_word = np.diff(chunk_offsets) <= MAX_WORD_LENGTH
        is_word[first_chunks[:-1]] = False
        words = chunks.filter(is_word).dictionary_encode()
        fallback_tokens = pa.array(
            map(self._encode_alone, chunks.filter(~is_word).to_pylist()),
            pa.list_(pa.int32()),
        )

        lookup_indices = np.empty(len(chunks), np.int64)
        lookup_indices[is_word] = words.indices.to_numpy()
        lookup_indices[~is_word] = len(words.dictionary) + np.arange(
            len(fallback_tokens)
        )
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary), fallback_tokens]
        ).take(lookup_indices)
        token_offsets = encoded.offsets.to_numpy()[first_chunks]
        tokens = np.insert(
            encoded.flatten().to_numpy(), token_offsets[1:], self.end_of_text
        )
        return tokens, token_offsets + np.arange(len(offsets))


def load_tokenizer(rank_file: str | None = None) -> Tokenizer:
    """Load a tiktoken rank file, defaulting to the multilingual vocabulary in `TOKENIZER_DIR`."""
    if rank_file is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise InputError(f"Pass a tiktoken rank file, or set {TOKENIZER_DIR_ENV_VAR}.")
    return Tokenizer(
        Path(
            rank_file or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        ).read_bytes()
    )
