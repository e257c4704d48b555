"""A word-level probabilistic suffix tree, stored as DataFrames for each depth.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). A context becomes a state only if
its next-word distribution diverges significantly from that of its suffix. A state smooths the
probabilities of its frequent next words towards the suffix's distribution, and backs off to that
distribution to allocate the remaining probability mass, so every distribution sums to 1.

A symbol is keyed by its hash. A longer n-gram's key combines the keys of its context (all but the
last symbol) and its suffix (all but the first).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log, log10
from xxhash import xxh3_64_intdigest

from trug.llm.arrays import hash_combine, lengths_to_offsets
from trug.llm.key_filter import BloomFilter
from trug.operators.skew import salted_join
from trug.sources.scratch import materialize, scratch_scope

# Hashes of the text boundary markers. Words are never whitespace, so none can equal a marker.
BEGIN, END = np.array(
    [xxh3_64_intdigest(mark) for mark in (b"\t", b"\n")], np.uint64
).view("i8")

_MIN_PROBABILITY_MASS = 1e-15


@dataclass(frozen=True)
class Level:
    """Frequent n-grams of one length (``sequences``) and their retained contexts (``states``).

    Each n-gram has a ``key``, a ``count`` and the conditional ``probability`` of its last symbol.
    """

    sequences: DataFrame
    states: DataFrame | None = None

    @cached_property
    def keys(self) -> BloomFilter:
        return BloomFilter.of(self.sequences, bits_per_key=8)


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree with frequent unigrams at level 0 and contexts of length ``d`` at level ``d``."""

    levels: tuple[Level, ...]

    @classmethod
    def root(cls, symbols: DataFrame, total: int) -> SuffixTree:
        """Build a unigram-only tree, where each symbol has probability ``(count + 1) / total``."""
        return cls(
            (Level(symbols.withColumn("probability", (col("count") + 1) / total)),)
        )

    @property
    def state_counts(self) -> list[int]:
        """The number of retained contexts of 1, 2, ... symbols."""
        return [level.states.count() for level in self.levels[1:]]

    def deepened(
        self, ngrams: DataFrame, smoothing: float, threshold: float
    ) -> SuffixTree:
        """Return a tree one level deeper from frequent n-gram counts, or ``self`` if there are none.

        A context is retained if its likelihood ratio statistic (twice its count times its
        Kullback-Leibler divergence from its suffix) exceeds ``threshold`` per next symbol.
        """
        parent = self.levels[-1].sequences
        key, count, total, suffix_prob = map(
            col, ("key", "count", "total", "inherited")
        )
        ngrams = ngrams.withColumnsRenamed({"first": "context", "second": "suffix"})
        suffixes = parent.selectExpr(
            "key AS suffix", "count AS total", "probability AS inherited"
        )
        joined = salted_join(ngrams, suffixes, "suffix", "total", key)
        # Materialize the new level's tables in the caller's scratch scope so they outlive this one.
        caller_ctx = copy_context()
        with scratch_scope():
            sequences = materialize(joined.select(key, "context", count, suffix_prob))
            if sequences.isEmpty():
                return self
            contexts = parent.select(key.alias("context"), count.alias("total"))
            states = caller_ctx.run(
                materialize, _select_states(sequences, contexts, smoothing, threshold)
            )
            # Null for contexts that were not retained as states.
            smoothed = (count + smoothing * suffix_prob) / (total + smoothing)
            sequences = salted_join(sequences, states, "context", "total", key).select(
                key,
                count,
                coalesce(smoothed, suffix_prob).alias("probability"),
                (log10(smoothed / suffix_prob) - col("log_backoff")).alias("gain"),
            )
            return SuffixTree(
                (*self.levels, Level(caller_ctx.run(materialize, sequences), states))
            )

    def gains(self) -> Iterator[DataFrame]:
        """Yield tables of the log10 probability ``gain`` over the root per occurrence of a ``key``.

        A state always contributes its backoff weight. When followed by a frequent next symbol, it
        also contributes a correction from the backoff estimate to that symbol's own probability.
        """
        for level in self.levels[1:]:
            yield level.states.selectExpr(
                "context AS key", "total AS count", "log_backoff AS gain"
            )
            yield level.sequences.select("key", "count", "gain").filter(
                col("gain").isNotNull()
            )


def ngram_keys(
    hashes: np.ndarray, lengths: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram keys and a mask of those within a single text, for n from 1 to ``max_order``.

    Keys are indexed by start position after each text is wrapped in ``BEGIN`` and ``END``.
    """
    keys = symbols = _add_boundary_markers(hashes, lengths)
    is_valid = np.ones(len(symbols), bool)
    yield keys, is_valid
    for offset in range(1, max_order):
        keys = hash_combine(keys[:-1], keys[1:])
        is_valid = is_valid[:-1] & (symbols[offset:] != BEGIN)
        yield keys, is_valid


def extensions(
    hashes: np.ndarray, lengths: np.ndarray, depth: int, frequent_keys: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and suffix keys of candidate n-grams where both pass the Bloom filter."""
    *_, (keys, is_valid) = ngram_keys(hashes, lengths, depth)
    maybe_frequent = is_valid & frequent_keys.passes(keys)
    starts = np.flatnonzero(
        maybe_frequent[:-1] & maybe_frequent[1:] & (keys[1:] != BEGIN)
    )
    return keys[starts], keys[starts + 1]


def _select_states(
    sequences: DataFrame, contexts: DataFrame, smoothing: float, threshold: float
) -> DataFrame:
    count, total, suffix_prob = map(col, ("count", "total", "inherited"))
    context_stats = sequences.groupBy("context").agg(
        F.count("*").alias("next_symbols"),
        F.sum(count).alias("count"),
        F.sum(suffix_prob).alias("inherited"),
        F.sum(count * log(count / suffix_prob)).alias("log_ratios"),
    )
    other_count = total - count
    other_suffix_prob = greatest(1 - suffix_prob, lit(_MIN_PROBABILITY_MASS))
    other_ratio = greatest(other_count, lit(1)) / total / other_suffix_prob
    divergence = col("log_ratios") - count * log(total) + other_count * log(other_ratio)
    other_smoothed = (other_count + smoothing * other_suffix_prob) / (total + smoothing)
    return (
        context_stats.join(contexts, "context")
        .filter(2 * divergence > threshold * col("next_symbols"))
        .select(
            "context",
            total,
            log10(other_smoothed / other_suffix_prob).alias("log_backoff"),
        )
    )


def _add_boundary_markers(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Wrap each text's word hashes in ``BEGIN`` and ``END`` markers."""
    positions = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
    return np.insert(hashes, positions, np.tile([BEGIN, END], len(lengths)))
