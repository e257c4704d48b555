"""Language-agnostic count and ratio features that describe the structure of a text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from trug.llm.arrays import lengths_to_offsets, pair_counts
from trug.llm.words import TokenizedTexts
from trug.llm.workers import Columns, with_text_columns

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_plain_words",
    "n_echo_words",
)

# Maps each ratio feature to its (numerator, denominator) count columns.
SHARES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
}

_SYMBOL_FLAGS = bytes(byte in SYMBOLS for byte in range(256))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns for each full ``text``, splitting words on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs at least twice in the text.
    - ``n_upper_words``: uppercase words. ``n_plain_words``: purely alphabetic words.
    - ``n_echo_words``: words identical to the previous word.

    All counts are 0 for a null or empty text. Rows are processed independently, and existing
    columns with the same names are overwritten.
    """
    return with_text_columns(
        docs, measure, ", ".join(f"{name} LONG" for name in COUNTS)
    )


def share(name: str) -> Column:
    """Compute the named ``SHARES`` ratio from the count columns, or 0 for a text with no words."""
    numerator, denominator = SHARES[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def measure(texts: pa.Array) -> Columns:
    """Compute the ``COUNTS`` for each text in a batch."""
    words = TokenizedTexts.split(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~_to_numpy(pc.ascii_is_space(lines.vocabulary))[lines.codes]
    line_count = lines.totals(has_word)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(_to_numpy(vocab_values)[words.codes])

    def count_distinct(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.bincount(pair_counts(rows, codes)[0], minlength=len(texts))

    return {
        "n_words": words.lengths,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": _symbol_counts(texts),
        "n_dup_lines": line_count
        - count_distinct(lines.rows[has_word], lines.codes[has_word]),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": line_count,
        "n_distinct_words": count_distinct(words.rows, words.codes),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_plain_words": sum_per_text(pc.utf8_is_alpha(words.vocabulary)),
        "n_echo_words": words.totals(words.echoes),
    }


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Flag words in repeated n-grams, factorizing word by word to get one ID per (text, n-gram)."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = words.rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    flags = b"".join(texts.cast(pa.large_binary()).to_pylist()).translate(_SYMBOL_FLAGS)
    indices = np.flatnonzero(np.frombuffer(flags, bool))
    return np.diff(
        np.searchsorted(indices, lengths_to_offsets(_to_numpy(pc.binary_length(texts))))
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
