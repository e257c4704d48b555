"""Exact token counts for every prefix of a text under a SentencePiece BPE model.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Of all tokens that
end at a given position, only one can therefore follow the last token of the preceding prefix, and
the count at that position is that prefix's count plus one. A single left-to-right pass yields all
counts, whereas encoding each prefix would take quadratic time. Counts are not monotonic: one more
character can complete a long token. See van Antwerpen and Neubeck, "So many tokens, so
little time" (2024).
"""

from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from trug.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from trug.llm.memo import BatchCache
from trug.llm.workers import Columns, with_text_columns

# SentencePiece replaces spaces with this marker and prepends one to every text.
SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 18

# Validation text: a prefix is miscounted if the model normalizes, lacks byte fallback or isn't BPE.
_PROBE_TEXT = (
    "  Internationalization's ﬁnal    test:\n\t1234 naïve 漢字 \U0001f9ff <s> aaaaaaa "
)


def count_tokens(
    docs: DataFrame, model_file: str, budget: int, keep_prefix_counts: bool = False
) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix within budget.

    BOS and EOS tokens are not counted. With ``keep_prefix_counts``, ``prefix_tokens`` holds the
    token counts of the first 0, 1, 2, ... characters, which ``tokens_in_prefix`` and
    ``longest_prefix_within`` can query without the model. A null or empty text has no tokens. Rows
    are processed independently, and existing columns with the same names are overwritten.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    model = Path(model_file).read_bytes()
    PrefixCounter(model).check_model()
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(model))

    def count_batch(texts: pa.Array) -> Columns:
        counts, lengths = counter.value.prefix_counts(texts)
        offsets = lengths_to_offsets(lengths)
        within_budget = np.flatnonzero(counts <= budget)
        fit_indices = within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
        return {
            "n_tokens": counts[offsets[1:] - 1],
            "fit_chars": fit_indices - offsets[:-1],
            "fit_tokens": counts[fit_indices],
            "prefix_tokens": list_array(counts, lengths),
        }

    schema = "n_tokens LONG, fit_chars LONG, fit_tokens LONG"
    if keep_prefix_counts:
        schema += ", prefix_tokens ARRAY<INT>"
    return with_text_columns(docs, count_batch, schema)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    index = greatest(lit(0), least(lit(n_chars), size(prefix_tokens) - 1))
    return get(prefix_tokens, index.cast("int"))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits the token budget."""
    lengths = transform(
        prefix_tokens, lambda count, n_chars: when(count <= budget, n_chars)
    )
    return array_max(lengths)


class PrefixCounter:
    """Counts prefix tokens by dynamic programming. Only the model bytes are sent to executors.

    Texts are split wherever two adjacent characters never occur together in a token, since no
    token can span that boundary. Each distinct segment is then processed once.
    """

    def __init__(self, model: bytes):
        self._model = model

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for all prefixes (including empty) and prefixes per text."""
        lengths = pc.utf8_length(texts).to_numpy() + 1
        text_starts = lengths_to_offsets(lengths)[:-1]
        escaped_text = "".join(f" {text}" for text in texts.to_pylist()).replace(
            " ", SPACE_MARK
        )
        segments = self._segments(escaped_text, text_starts).dictionary_encode()
        segment_deltas = self._solve(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        deltas = np.frombuffer(b"".join(segment_deltas), np.int16)
        sizes = np.fromiter(map(len, segment_deltas), np.int64) // deltas.itemsize
        codes = segments.indices.to_numpy()
        deltas = deltas[concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[text_starts] - deltas[text_starts], lengths)
        counts[text_starts] = 0
        return counts, lengths

    def check_model(self) -> None:
        """Raise ``ValueError`` if the computed prefix counts disagree with the model's encoder."""
        prefixes = [_PROBE_TEXT[:end] for end in range(len(_PROBE_TEXT) + 1)]
        expected = [len(self._processor.encode(prefix)) for prefix in prefixes]
        if self.prefix_counts(pa.array([_PROBE_TEXT]))[0].tolist() != expected:
            raise ValueError(
                "the model must be BPE with byte fallback and without normalization"
            )

    def _segments(self, escaped_text: str, text_starts: np.ndarray) -> pa.Array:
        char_to_id, can_merge = self._neighbours
        char_ids = char_to_id[np.frombuffer(escaped_text.encode("utf-32-le"), "<u4")]
        is_start = np.ones(len(char_ids) + 1, bool)
        is_start[1:-1] = ~can_merge[char_ids[:-1], char_ids[1:]]
        is_start[text_starts] = True
        data = np.frombuffer(escaped_text.encode() + b"\0", np.uint8)
        character_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = character_offsets[is_start]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)

    def _count_changes(self, segment: str) -> bytes:
        """Return the token count delta at each character of the segment, packed as int16."""
        pieces = self._pieces
        may_follow = self._may_follow
        max_length = self._longest_piece
        last_tokens = [""]
        counts = [0]
        deltas = array("h")
        for end in range(1, len(segment) + 1):
            # If no longer token is valid, the loop ends on the single character, which must be.
            for start in range(max(0, end - max_length), end):
                token = segment[start:end]
                if token in pieces and (
                    start == end - 1 or may_follow(last_tokens[start], token)
                ):
                    break
            count = counts[start] + (1 if token in pieces else len(token.encode()))
            deltas.append(count - counts[-1])
            counts.append(count)
            last_tokens.append(token)
        return deltas.tobytes()

    @cached_property
    def _solve(self) -> BatchCache:
        return BatchCache(
            lambda segments: [self._count_changes(segment) for segment in segments]
        )

    @cached_property
    def _may_follow(self):
        # Prepend an out-of-vocabulary character so the leading space marker cannot join the pair.
        encode = self._processor.encode
        pad_len = len(encode("\0"))

        def get_ids(token: str) -> list[int]:
            return (
                [self._pieces[token]]
                if token in self._pieces
                else encode(f"\0{token}")[pad_len:]
            )

        @lru_cache(_PAIR_CACHE_SIZE)
        def may_follow(left: str, right: str) -> bool:
            return encode(f"\0{left}{right}")[pad_len:] == get_ids(left) + get_ids(
                right
            )

        return may_follow

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> dict[str, int]:
        """Piece-to-ID mapping, excluding control, unknown and byte tokens."""
        model = self._processor
        return {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }

    @cached_property
    def _longest_piece(self) -> int:
        return max(map(len, self._pieces))

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A compact ID for each code point, and a matrix of the ID pairs adjacent in some token."""
        pairs = {pair for piece in self._pieces for pair in zip(piece, piece[1:])}
        code_points = np.array(
            [[ord(left), ord(right)] for left, right in pairs], np.int64
        )
        alphabet = np.unique(code_points)
        char_to_id = np.zeros(0x110000, np.int32)
        char_to_id[alphabet] = np.arange(1, len(alphabet) + 1)
        can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
        can_merge[tuple(char_to_id[code_points.reshape(-1, 2)].T)] = True
        return char_to_id, can_merge
