"""Word n-gram shingling and Jaccard similarity thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from trug.llm.arrays import run_starts
from trug.llm.words import TokenizedTexts, window_hashes


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold over sets of word n-grams.

    All bounds use integer arithmetic, so a pair exactly at the threshold counts as similar.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError(
                "shingles need at least 1 word, and the threshold lies in (0, 1]"
            )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: int
    ) -> np.ndarray:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        union = size + other_size - overlap
        return overlap * self._ratio.denominator >= union * self._ratio.numerator

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, which also bounds the size of the union."""
        return size * self._ratio.denominator // self._ratio.numerator

    def most_missing(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return (
            size
            * (self._ratio.denominator - self._ratio.numerator)
            // self._ratio.denominator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, ascending so all sets share one order.

    A text shorter than ``shingle_words`` yields a single shingle, and one with no words yields none.
    """
    words = TokenizedTexts.lowered(texts)
    shingle_hashes = window_hashes(words.hashes, shingle_words)
    sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start < shingle_words:
            sets.append(window_hashes(words.hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return sets
