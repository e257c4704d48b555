"""Tokenize batches of texts into integer arrays for vectorized processing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trug.llm.arrays import hash_combine, lengths_to_offsets, parent_indices

# Matches a character from a script written without spaces, or non-ASCII punctuation.
_LONE_OR_SEPARATING = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)
_BLANK_PUNCTUATION = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's tokens in order, dictionary-encoded as ``codes`` into a ``vocabulary``.

    ``lengths`` holds the token count of each text.
    """

    codes: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalizing."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lowered(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters, then tokenize with ``split``."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric runs, or by character in scripts without spaces."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(texts), _LONE_OR_SEPARATING, r" \1 "
        )
        validity, offsets, data = spaced.buffers()
        data = pa.py_buffer(data.to_pybytes().translate(_BLANK_PUNCTUATION))
        return cls.split(
            pa.Array.from_buffers(spaced.type, len(spaced), [validity, offsets, data])
        )

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of tokens, dropping empty strings."""
        tokens = token_lists.flatten()
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = token_lists.value_lengths().to_numpy()
        vocabulary = encoded.dictionary
        empty_code = pc.index(vocabulary, "").as_py()
        if empty_code >= 0:
            empty_positions = np.flatnonzero(codes == empty_code)
            lengths = lengths - np.diff(
                np.searchsorted(empty_positions, lengths_to_offsets(lengths))
            )
            codes = np.delete(codes - (codes > empty_code), empty_positions)
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
            )
        return cls(codes, lengths.astype(np.int64), vocabulary)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return parent_indices(self.lengths)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, token_bytes), np.uint64).view(
            np.int64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across batches."""
        return self.vocabulary_hashes[self.codes]

    @cached_property
    def echoes(self) -> np.ndarray:
        """A boolean mask of tokens that repeat the previous token in the same text."""
        is_repeat = np.zeros(len(self.codes), bool)
        is_repeat[1:] = (self.codes[1:] == self.codes[:-1]) & (
            self.rows[1:] == self.rows[:-1]
        )
        return is_repeat

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start of every window of ``size`` tokens that fits within a single text."""
        window_end_rows = self.rows[size - 1 :]
        return np.flatnonzero(self.rows[: len(window_end_rows)] == window_end_rows)

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.offsets])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` values."""
    hashes = values
    for step in range(1, size):
        hashes = hash_combine(hashes[:-1], values[step:])
    return hashes
