"""Text scoring with a variable-order language model trained on the whole corpus.

All counts are exact and cover every training text. The vocabulary and the ``suffix_tree``, which
is built one level at a time, grow with the corpus and remain distributed tables. A text's score is
a sum over its words and n-grams. The most frequent are looked up in a size-limited broadcast, and
the remaining words with a join. The remaining n-grams, up to ``max_depth`` per word in a large
model, are shuffled as arrays for lookup. Both distributed lookups handle key skew, since a key
that was rare in training may dominate the texts being scored. Words and n-grams are identified by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from trug.llm.arrays import KeyIndex, list_array, parent_indices
from trug.llm.counting import count_keys, count_pairs
from trug.llm.key_filter import BloomFilter
from trug.llm.key_sums import key_sums
from trug.llm.suffix_tree import BEGIN, END, SuffixTree, extensions, ngram_keys
from trug.llm.words import TokenizedTexts
from trug.llm.workers import Columns, with_text_columns
from trug.operators.skew import salted_join_with_sketch
from trug.sources.scratch import materialize
from trug.sources.tables import create_local_dataframe

# Maximum number of model entries to broadcast for scoring. The selection never affects scores.
BROADCAST_ENTRIES = 1 << 20

# Target bytes of training text per shard when aggregating counts.
_SHARD_BYTES = 8 << 20

# A context that would exceed this fraction of one shard is a hot key and is spread over all shards.
_HOT_SHARE = 1 / 8

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeShape:
    """Hyperparameters for context selection and smoothing.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    ``smoothing`` is the pseudocount given to the distribution of a context's suffix.
    """

    max_depth: int = 3
    min_count: int = 4
    smoothing: float = 4.0

    def __post_init__(self):
        if self.max_depth < 0 or min(self.min_count, self.smoothing) <= 0:
            raise ValueError(
                "the depth must not be negative, and the other settings positive"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A language model whose tokens are a text's ASCII-lowercased words plus one end token.

    ``entries`` has one row per ``key`` that affects scoring, with its training ``count``, its
    ``gain`` in the tree, and its ``base``: ``log10(count + 1)`` for a token and 0 otherwise.
    """

    entries: DataFrame
    tokens: int
    distinct_tokens: int
    tree: SuffixTree

    @classmethod
    def fit(cls, docs: DataFrame, params: TreeShape = TreeShape()) -> LanguageModel:
        """Train on the full ``text`` of every row. A null or empty text is just the end token."""
        spark = docs.sparkSession
        sc = docs.sparkSession.sparkContext
        num_docs, total_bytes = docs.agg(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        num_shards = max(
            sc.defaultParallelism, math.ceil((total_bytes or 0) / _SHARD_BYTES)
        )
        word_counts = count_keys(
            docs, lambda texts: TokenizedTexts.lowered(texts).hashes, num_shards
        )
        with _eager_shuffle_cleanup(spark):
            vocabulary = materialize(word_counts)
        distinct_words, num_words = vocabulary.agg(F.count("*"), F.sum("count")).first()
        num_tokens = (num_words or 0) + num_docs
        vocab_size = distinct_words + bool(num_docs)

        sentinels = create_local_dataframe(
            spark,
            [(int(BEGIN), num_docs), (int(END), num_docs)],
            "key LONG, count LONG",
        )
        symbols = vocabulary.unionByName(sentinels)
        count = col("count")
        tree = SuffixTree.root(
            symbols.filter(count >= params.min_count), num_tokens + vocab_size + 1
        )
        # Each probability that a state adds must improve the fit enough to offset its BIC penalty.
        bic_penalty = math.log(num_tokens + 1)
        for depth in range(1, params.max_depth + 1):
            find_candidates = partial(
                _extensions, depth, sc.broadcast(tree.levels[-1].keys)
            )
            hot_df = tree.levels[-1].sequences.filter(
                count > _HOT_SHARE * num_tokens / num_shards
            )
            hot_keys = [row.key for row in hot_df.select("key").collect()]
            frequent = count_pairs(
                docs, find_candidates, num_shards, params.min_count, hot_keys
            )
            with _eager_shuffle_cleanup(spark):
                tree = tree.deepened(frequent, params.smoothing, bic_penalty)
            if len(tree.levels) == depth:
                break

        base = when(col("key") != int(BEGIN), log10(count + 1)).otherwise(0.0)
        contributions = symbols.withColumns({"base": base, "gain": lit(0.0)})
        for gains in tree.gains():
            contributions = contributions.unionByName(
                gains.withColumn("base", lit(0.0))
            )
        entries = contributions.groupBy("key").agg(
            F.max(count).alias("count"),
            F.sum("base").alias("base"),
            F.sum("gain").alias("gain"),
        )
        with _eager_shuffle_cleanup(spark):
            return cls(materialize(entries), num_tokens, vocab_size, tree)

    def score(
        self, docs: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text. ``base_score`` uses unigram counts
        with add-one smoothing, reserving one count for unknown words. ``score`` conditions each
        token on its longest retained context. A null or empty text counts as one token. Rows with
        null or duplicate ids are scored normally, and other columns are ignored. A model trained
        on an empty corpus scores everything 0.
        """
        spark = docs.sparkSession
        sc = docs.sparkSession.sparkContext
        is_rare = col("count") <= _broadcast_count_cutoff(
            self.entries, broadcast_entries
        )
        with _eager_shuffle_cleanup(spark):
            bloom_filter = sc.broadcast(BloomFilter.of(self.entries, bits_per_key=16))
        common_entries = sc.broadcast(_collect_entries(self.entries.filter(~is_rare)))
        score_common = partial(
            _score_common_entries, len(self.tree.levels), bloom_filter, common_entries
        )

        schema = (
            "n_tokens LONG, n_known LONG, base DOUBLE, gain DOUBLE, "
            "symbols ARRAY<LONG>, sequences ARRAY<LONG>"
        )
        partial_scores = with_text_columns(
            docs.select("doc_id", "text"), score_common, schema
        ).drop("text")
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        is_symbol = (col("base") > 0) | (col("key") == int(BEGIN))
        symbols = partial_scores.select("row", explode("symbols").alias("key"))
        rare_entries = self.entries.filter(is_rare)
        symbol_scores = salted_join_with_sketch(
            symbols, rare_entries.filter(is_symbol), "key", col("row")
        )
        ngram_gains = key_sums(
            partial_scores.selectExpr("row", "sequences AS keys"),
            rare_entries.filter(~is_symbol).selectExpr("key", "gain AS value"),
        )
        rare_sums = (
            symbol_scores.select("row", "base", "gain")
            .unionByName(ngram_gains.selectExpr("row", "0D AS base", "value AS gain"))
            .groupBy("row")
            .agg(
                count_if(col("base") > 0).alias("rare_n_known"),
                F.sum("base").alias("rare_base"),
                F.sum("gain").alias("rare_gain"),
            )
        )
        num_known, base, gain = (
            col(name) + coalesce(f"rare_{name}", lit(0))
            for name in ("n_known", "base", "gain")
        )
        base_score = base - col("n_tokens") * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        return partial_scores.join(rare_sums, "row", "left").select(
            "doc_id",
            "n_tokens",
            num_known.alias("n_known"),
            base_score.alias("base_score"),
            (base_score + gain).alias("score"),
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _extensions(
    depth: int, frequent: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.lowered(texts)
    return extensions(words.hashes, words.lengths, depth, frequent.value)


def _score_common_entries(
    longest: int, listed: Broadcast, common: Broadcast, texts: pa.Array
) -> Columns:
    """Return each text's sums over the broadcast entries, and keys that may match rare entries."""
    words = TokenizedTexts.lowered(texts)
    index, bases, gains = common.value
    keys, starts = [], []
    for ngrams, in_bounds in ngram_keys(words.hashes, words.lengths, longest):
        starts.append(np.flatnonzero(in_bounds & listed.value.passes(ngrams)))
        keys.append(ngrams[starts[-1]])
    keys, rows = (
        np.concatenate(keys),
        parent_indices(words.lengths + 2)[np.concatenate(starts)],
    )
    matches = index.find(keys)
    is_common = matches >= 0
    rare_indices = np.flatnonzero(matches < 0)
    matches = matches[is_common]
    common_rows = rows[is_common]
    is_symbol = rare_indices < len(starts[0])

    def group_keys_by_text(indices: np.ndarray) -> pa.ListArray:
        order = np.argsort(rows[indices], kind="stable")
        return list_array(
            keys[indices][order], np.bincount(rows[indices], minlength=len(texts))
        )

    return {
        "n_tokens": words.lengths + 1,
        "n_known": np.bincount(common_rows[bases[matches] > 0], minlength=len(texts)),
        "base": np.bincount(common_rows, bases[matches], len(texts)),
        "gain": np.bincount(common_rows, gains[matches], len(texts)),
        "symbols": group_keys_by_text(rare_indices[is_symbol]),
        "sequences": group_keys_by_text(rare_indices[~is_symbol]),
    }


def _broadcast_count_cutoff(entries: DataFrame, capacity: int) -> int:
    """Return the count that at most ``capacity`` entries exceed, or -1 if all entries fit."""
    for count, size in sorted(
        entries.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            return count
    return -1


def _collect_entries(entries: DataFrame) -> tuple[KeyIndex, np.ndarray, np.ndarray]:
    keys, bases, gains = entries.select("key", "base", "gain").toArrow().columns
    return KeyIndex(keys.to_numpy()), bases.to_numpy(), gains.to_numpy()
