"""Benchmark decontamination using exact and approximate word-level matching.

An item of ``m`` words may differ from a passage by ``k = floor(m * error_rate)`` word insertions,
deletions or substitutions. If it is split into ``k + 1`` pieces, at least one must match exactly.
Pieces are looked up by hash at every word position in a document, and only the window around a hit
is verified, using the bit-parallel edit distance of Myers (1999). No match within ``k`` edits is
missed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from trug.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    value_counts,
)
from trug.llm.words import TokenizedTexts, window_hashes
from trug.llm.workers import Columns, filter_by_text, sanitize_text, with_text_columns
from trug.operators.relational import unique_column_name
from trug.sources.scratch import materialize

ERROR_RATE = 0.2

# Approximate size of benchmark text an executor indexes at once. Larger inputs take more passes.
BLOCK_BYTES = 16 << 20

# Maximum words per lookup key. Truncating longer pieces only adds candidates.
_KEY_WORDS = 8

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id LONG, distance INT, item_words INT, start LONG, end LONG>>"
)


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` column with the best passage for each ``(item_id, text)`` in a document.

    Each match has the word-level edit ``distance``, ``item_words`` and the passage's word offsets
    ``[start, end)``. Ties resolve to the first passage. Case, punctuation and whitespace are
    ignored. Null texts and texts without words never match, and benchmark items are deduplicated.
    Rows are searched independently, and any existing ``matches`` column is overwritten.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be in [0, 1)")
    items = materialize(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    temp_col = unique_column_name(docs, "found")

    docs = docs.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(PieceIndex(block, error_rate))
        # Materialize between passes so that a task does not load every block at once.
        searched = with_text_columns(
            materialize(docs) if block_id else docs,
            partial(_search, index, temp_col),
            f"{temp_col} {_MATCHES_SCHEMA}",
        )
        docs = searched.withColumn(
            "matches", sort_array(concat("matches", temp_col))
        ).drop(temp_col)
    return docs


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows in which ``with_matches`` finds a benchmark item, leaving the rest unchanged."""
    search = partial(with_matches, benchmark=benchmark, error_rate=error_rate)
    return filter_by_text(docs, search, F.size("matches") == 0)


class PieceIndex:
    """An inverted index of the pieces in a block of benchmark items, keyed by word n-gram hash."""

    def __init__(self, items: pa.Table, error_rate: float):
        words = TokenizedTexts.normalized(items["text"].combine_chunks())
        rate = Fraction(error_rate).limit_denominator(10_000)
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._lengths = words.lengths
        self._budgets = words.lengths * rate.numerator // rate.denominator

        piece_counts = np.minimum(self._budgets + 1, words.lengths)
        item_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = (
            piece_indices * words.lengths[item_indices] // piece_counts[item_indices]
        )
        ends = (
            (piece_indices + 1)
            * words.lengths[item_indices]
            // piece_counts[item_indices]
        )
        key_sizes = np.minimum(ends - starts, _KEY_WORDS)
        self._pieces = {}
        for size in np.unique(key_sizes).tolist():
            key_items = item_indices[key_sizes == size]
            key_starts = starts[key_sizes == size]
            keys = window_hashes(words.hashes, size)[
                words.offsets[key_items] + key_starts
            ]
            order = np.argsort(keys)
            unique_keys, counts = value_counts(keys)
            self._pieces[size] = (
                KeyIndex(unique_keys),
                lengths_to_offsets(counts),
                key_items[order],
                key_starts[order],
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the benchmark matches for each text."""
        words = TokenizedTexts.normalized(texts)
        matches = [[] for _ in range(len(texts))]
        for (row, item), alignments in self._piece_hits(words).items():
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            if match := self._verify(item, text, sorted(alignments)):
                matches[row].append(match)
        return matches

    def _piece_hits(self, words: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per text and item, assuming no shift before each hit."""
        alignments = defaultdict(set)
        for size, (keys, offsets, items, starts) in self._pieces.items():
            key_ids = keys.find(window_hashes(words.hashes, size))
            positions = np.flatnonzero(key_ids >= 0)
            posting_starts = offsets[key_ids[positions]]
            counts = np.diff(offsets)[key_ids[positions]]
            pieces = concat_ranges(posting_starts, counts)
            positions = np.repeat(positions, counts)
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            item_starts = positions - words.offsets[rows] - starts[pieces]
            for row, item, start in zip(
                rows.tolist(), items[pieces].tolist(), item_starts.tolist()
            ):
                alignments[row, item].add(start)
        return alignments

    def _verify(
        self, item: int, text: np.ndarray, alignments: list[int]
    ) -> tuple | None:
        pattern = self._words[self._offsets[item] : self._offsets[item + 1]].tolist()
        max_edits = int(self._budgets[item])
        best_distance, best_end = max_edits + 1, 0
        for start, end in _merge_spans(alignments, max_edits, len(pattern) + max_edits):
            distance, length = find_best_match(pattern, text[start:end].tolist())
            if distance < best_distance:
                best_distance, best_end = distance, start + length
        if best_distance > max_edits:
            return None
        match_window = text[
            max(0, best_end - len(pattern) - best_distance) : best_end
        ].tolist()
        _, length = find_best_match(pattern[::-1], match_window[::-1])
        return (
            self._item_ids[item],
            best_distance,
            len(pattern),
            best_end - length,
            best_end,
        )


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and the earliest end offset.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` marks a vertical delta of +1 or -1 from row ``i`` to
    row ``i + 1`` in the current column of the edit distance matrix. Python's arbitrary-precision
    integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best_match[0]:
            best_match = distance, end
    return best_match


def _merge_spans(
    positions: list[int], pad_left: int, pad_right: int
) -> Iterator[tuple[int, int]]:
    """Pad each position into a span and merge overlapping spans. Positions must be ascending."""
    start = positions[0] - pad_left
    end = positions[0] + pad_right
    for position in positions[1:]:
        if position - pad_left > end:
            yield max(0, start), end
            start = position - pad_left
        end = position + pad_right
    yield max(0, start), end


def _search(index: Broadcast, column: str, texts: pa.Array) -> Columns:
    return {column: index.value.search(texts)}
