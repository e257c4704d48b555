"""Tests for the label model and toxicity classifier. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import EDGE_CASE_TEXTS, documents, label_table, random_words
from trug.llm.label_model import LabelModel
from trug.llm.lexicons import candidate_terms
from trug.llm.toxicity import ToxicityClassifier
from trug.llm.toxicity_voters import Voters

SLANG = ["grukan", "grukel", "grukos", "xylph"]


def corpus(seed, count, toxic_terms):
    """Generate texts and labels, mixing toxic terms into every fifth text."""
    rng, texts = random.Random(seed), []
    labels = [int(i % 5 == 0) for i in range(count)]
    for is_toxic in labels:
        words = random_words(rng, rng.randint(30, 400))
        words += rng.choices(toxic_terms, k=is_toxic * (3 + len(words) // 60))
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, labels


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    tpr = [0.8, 0.7, 0.6, 0.9, 0.5]
    fpr = [0.02, 0.05, 0.01, 0.03, 0.2]
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(precision(y_true, votes), abs=0.05)
    assert (
        model.negative.correlations[4, 5]
        > 0.99
        > 0.1
        > abs(model.negative.correlations[0, 4])
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 0, 0, 1, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.9


def precision(y_true, votes):
    return votes[y_true].sum(axis=0) / votes.sum(axis=0)


def test_voters_match_words_and_phrases():
    voters = Voters()
    texts = [
        "",
        "A kind word.",
        "Idiot!",
        "Shut up, you worthless MORON.",
        "idiot " + "so " * 5000,
    ]
    votes = voters.votes_in(voters.ballots(pa.array(texts)))
    triggered = [
        {name for name, vote in zip(voters.names, row) if vote} for row in votes
    ]
    expected_voters = {"sustained", "insults", "contempt", "dismissal"}
    assert triggered == [set(), set(), {"insults"}, expected_voters, set()]


def test_learns_slang_from_labels_without_overfitting_to_duplicates(spark):
    texts, labels = corpus(1, 300, SLANG)
    texts = texts + texts[:1] * 150
    labels = labels + [1] * 150
    model = ToxicityClassifier.fit(
        documents(spark, texts), label_table(spark, enumerate(labels))
    )
    test_texts, expected = corpus(2, 100, SLANG)
    test_texts.append(" ".join(random_words(random.Random(3), 200_000)))
    docs_df = documents(spark, test_texts + EDGE_CASE_TEXTS).withColumn(
        "score", lit("clash")
    )
    scores = [
        row.score
        for row in model.score(docs_df).orderBy("doc_id").select("score").collect()
    ]
    assert [int(score >= 0.3) for score in scores] == expected + [0] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert scores[101] == scores[102] == min(scores)


def test_candidate_terms_returns_all_qualifying_terms_without_truncation(spark):
    words = [f"{i:04d}gruk" for i in range(6000)]
    docs_df = documents(spark, [" ".join(words)] * 30 + ["ba de fi"] * 30)
    examples_df = docs_df.withColumn("label", (col("doc_id") < 30).cast("int"))
    assert candidate_terms(examples_df) == words


def test_learns_slang_from_cooccurrence_without_labels(spark):
    texts, _ = corpus(1, 600, ["idiot", "moron", "scum", "vile", "damn", *SLANG])
    model = ToxicityClassifier.fit(documents(spark, texts), label_table(spark, []))
    assert any(term.startswith("gruk") for term in model.terms)
    test_df = documents(
        spark, ["ba de grukan fi grukel grukos grukan grukel go", "ba de fi go"]
    )
    assert [row.score > 0.3 for row in model.score(test_df).collect()] == [True, False]
