"""Test the suffix tree model against a recursive reference, and that probabilities sum to 1."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit, repeat

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    random_words,
)
from trug.llm.arrays import hash_combine, argsort_hashes
from trug.llm.counting import count_pairs
from trug.llm.key_sums import key_sums
from trug.llm.language_model import LanguageModel, TreeShape
from trug.llm.words import TokenizedTexts
from trug.sources.tables import create_local_dataframe

SHAPE = TreeShape(max_depth=3, min_count=4, smoothing=4.0)
BEGIN, END = "\t", "\n"


class ReferenceSuffixTree:
    """Reference implementation of the model using dictionaries and recursion."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.tokens = self.after[()].total()
        self.probability = cache(self._probability)

    @staticmethod
    def steps(text):
        tokens = (BEGIN, *split_lowercase_words(text), END)
        return [(tokens[max(0, i - 3) : i], tokens[i]) for i in range(1, len(tokens))]

    def _probability(self, context, word):
        counts = self.after[context]
        if not context:
            return (counts[word] + 1) / (self.tokens + len(counts) + 1)
        frequent_probs = {
            w: self.probability(context[1:], w) for w in counts if counts[w] >= 4
        }
        total = counts.total()
        rare_mass = 1 - sum(frequent_probs.values())
        rare_count = total - sum(counts[w] for w in frequent_probs)
        cells = [(counts[w], prob) for w, prob in frequent_probs.items()] + [
            (rare_count, rare_mass)
        ]
        g_statistic = 2 * sum(
            count * math.log(count / total / prob) for count, prob in cells if count
        )
        backoff_prob = self.probability(context[1:], word)
        if not frequent_probs or g_statistic <= math.log(self.tokens + 1) * len(
            frequent_probs
        ):
            return backoff_prob
        count = (
            counts[word]
            if word in frequent_probs
            else rare_count * backoff_prob / rare_mass
        )
        return (count + 4 * backoff_prob) / (total + 4)


def random_phrase_texts(seed, count):
    """Mix random words with two phrases whose last word depends on three words of context."""
    rng = random.Random(seed)
    phrases = ["red fox Runs home", "old fox Runs away"]
    return [
        " ".join(
            rng.choice([*phrases, *random_words(rng, 6)])
            for _ in range(rng.randint(0, 40))
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def trained(spark):
    texts = random_phrase_texts(1, 150) + EDGE_CASE_TEXTS
    return LanguageModel.fit(documents(spark, texts), SHAPE), ReferenceSuffixTree(texts)


def test_scores_match_reference_tree(spark, trained):
    model, reference = trained
    texts = (
        random_phrase_texts(2, 40)
        + EDGE_CASE_TEXTS
        + [" ".join(random_phrase_texts(3, 3000))]
    )
    docs = documents(spark, texts).withColumns({"score": lit(""), "row": lit(0)})
    scored = model.score(docs).orderBy("doc_id").collect()
    assert model.tokens == reference.tokens and len(scored) == len(texts)
    for row, text in zip(scored, texts):
        ngrams = reference.steps(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(word in reference.after[()] for _, word in ngrams)
        base_score = sum(
            math.log10(reference.probability((), word)) for _, word in ngrams
        )
        score = sum(math.log10(reference.probability(*ngram)) for ngram in ngrams)
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


@pytest.mark.parametrize(
    "context", [(), (BEGIN,), ("fox",), ("red", "fox", "runs"), ("x", "ba")]
)
def test_next_word_probabilities_sum_to_one(trained, context):
    _, reference = trained
    words = [*reference.after[()], "any unknown word"]
    assert sum(reference.probability(context, word) for word in words) == pytest.approx(
        1
    )


def test_only_contexts_that_change_the_prediction_become_states(spark, trained):
    model, _ = trained
    _, bigram_states, trigram_states = model.tree.state_counts
    assert trigram_states == 2 and bigram_states < 0.05 * len(model.tree.levels[1].keys)
    docs = documents(
        spark, ["red fox runs home", "red fox runs away", "", ""], [None, 1, 1, 1]
    )
    unlikely, likely, *empty_rows = sorted(
        model.score(docs).collect(), key=lambda row: row.score
    )
    assert likely.doc_id is None and likely.score > unlikely.score + 1.5
    assert [row.n_tokens for row in empty_rows] == [1, 1]


def test_scoring_salts_hot_keys_that_were_rare_in_training(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = LanguageModel.fit(documents(spark, ["seldom"]), TreeShape(max_depth=0))
    scored = model.score(documents(spark, ["seldom " * 50 + "never"] * 40))
    scored.explain()
    assert re.search(r"hashpartitioning\(key#\d+L, salt", capsys.readouterr().out)
    score = pytest.approx(51 * math.log10(2 / 5) + math.log10(1 / 5))
    assert scored.drop("doc_id").collect() == [(52, 51, score, score)] * 40


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    filler = spark.range(500, numPartitions=2).select(
        repeat(lit("a "), 10_000).alias("text")
    )
    phrase_docs = documents(spark, ["red fox runs home"] * 4)
    model = LanguageModel.fit(filler.union(phrase_docs.select("text")))
    row = model.score(phrase_docs).first()
    assert model.tokens > 5_000_000 and row.score > row.base_score + 20


@pytest.mark.parametrize("room", [0, 25])
def test_scores_match_reference_when_model_exceeds_broadcast_limit(
    spark, monkeypatch, room
):
    monkeypatch.setattr("trug.llm.key_filter.MAX_BROADCAST_BYTES", 8)
    train_texts = random_phrase_texts(1, 150) + EDGE_CASE_TEXTS * 4
    texts = random_phrase_texts(2, 40) + EDGE_CASE_TEXTS
    model = LanguageModel.fit(documents(spark, train_texts), SHAPE)
    reference = ReferenceSuffixTree(train_texts)
    scored = model.score(documents(spark, texts), broadcast_entries=room).orderBy(
        "doc_id"
    )
    expected = [
        sum(
            math.log10(reference.probability(*ngram)) for ngram in reference.steps(text)
        )
        for text in texts
    ]
    assert [row.score for row in scored.collect()] == pytest.approx(expected, rel=1e-9)


def test_scoring_without_broadcast_does_not_shuffle_one_row_per_ngram(
    spark, configure, shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(spark, ["red fox runs home old fox runs away " * 500] * 10)
    model = LanguageModel.fit(docs, SHAPE)
    assert (
        shuffled(lambda: model.score(docs, broadcast_entries=0).collect())
        < 1.1 * model.tokens
    )


def test_count_pairs_sharding_adds_little_shuffle_overhead(spark, shuffled):
    def extract_pairs(texts):
        hashes = TokenizedTexts.split(texts).hashes
        return hashes[::2], hashes[1::2]

    text = " ".join(f"a{i // 20} b{i}" for i in range(40_000))
    docs = documents(spark, [text])
    unsharded, sharded = (
        count_pairs(docs, extract_pairs, num_shards) for num_shards in (1, 16)
    )
    assert shuffled(sharded.count, "Bytes") < 1.1 * shuffled(unsharded.count, "Bytes")
    pair_counts = sorted(unsharded.collect())
    with_hot_key = count_pairs(
        docs, extract_pairs, 16, hot_firsts=[pair_counts[0].first]
    )
    assert len(pair_counts) == 40_000 and sorted(with_hot_key.collect()) == pair_counts


def test_key_sums_handles_hot_duplicate_and_unknown_keys(spark):
    values = {key: key / 4 for key in range(-300, 300)}
    key_lists = {row: [7] * 50 + [row, row, -row, 1000 + row] for row in range(400)} | {
        400: []
    }
    sums = key_sums(
        create_local_dataframe(spark, key_lists.items(), "row LONG, keys ARRAY<LONG>"),
        create_local_dataframe(spark, values.items(), "key LONG, value DOUBLE"),
    )
    expected = {
        row: sum(values.get(key, 0) for key in keys)
        for row, keys in key_lists.items()
        if keys
    }
    assert sorted(sums.collect()) == sorted(expected.items())


def test_key_sums_does_not_explode_keys_into_rows(spark, task_metrics):
    key_lists = create_local_dataframe(
        spark, [(0, [7, 8] * 50_000)], "row LONG, keys ARRAY<LONG>"
    )
    values = create_local_dataframe(spark, [(7, 0.5)], "key LONG, value DOUBLE")
    actual = []
    tasks = task_metrics(lambda: actual.extend(key_sums(key_lists, values).collect()))
    metrics = [metric for task in tasks for metric in task["Accumulables"]]
    row_counts = [
        int(m["Update"]) for m in metrics if m.get("Name") == "number of output rows"
    ]
    assert max(row_counts) < 1000 and actual == [(0, 25_000.0)]


def test_key_sums_does_not_shuffle_one_row_per_lookup_entry(spark, shuffled):
    values = spark.range(-50_000, 50_000, 1, 2).selectExpr(
        "id AS key", "id / 4 AS value"
    )
    key_lists = create_local_dataframe(
        spark, [(0, [-50_000, 7, 7, 50_000])], "row LONG, keys ARRAY<LONG>"
    )
    actual = []
    assert shuffled(lambda: actual.extend(key_sums(key_lists, values).collect())) < 1000
    assert actual == [(0, -12_496.5)]


def test_key_sums_finds_all_entries_across_batches_and_shards(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr("trug.llm.key_sums._SHARD_KEYS", 500)
    values = spark.range(-1000, 1000, numPartitions=1).selectExpr(
        "id AS key", "id / 4 AS value"
    )
    key_lists = {row: [-3, 999, row] for row in range(-1000, 1000)}
    sums = key_sums(
        create_local_dataframe(spark, key_lists.items(), "row LONG, keys ARRAY<LONG>"),
        values,
    )
    assert sorted(sums.collect()) == [
        (row, sum(keys) / 4) for row, keys in key_lists.items()
    ]


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_argsort_hashes_sorts_keys_differing_only_in_low_bits(size):
    small_keys = np.random.default_rng(1).integers(-500, 500, size)
    for keys in small_keys, hash_combine(small_keys, 0):
        assert argsort_hashes(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, ["a b"])).collect() == [(0, 3, 0, 0.0, 0.0)]
