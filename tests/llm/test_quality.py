"""Test the quality classifier and the learned quality rules."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    labelled_texts,
    label_table,
    random_words,
    split_words,
)
from trug.llm.quality_classifier import QualityClassifier, fit_hinge, log_count_ratios
from trug.llm.quality_rules import Condition, DecisionList, learn_rules
from trug.llm.text_statistics import measure


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


@settings(max_examples=200)
@given(st.lists(st.text("aaAé#|   \n\n\r", max_size=60), min_size=1, max_size=6))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_text_statistics_match_reference(texts):
    actual = measure(pa.array(["not part of the slice", *texts])[1:])
    for i, text in enumerate(texts):
        expected = reference_text_statistics(text)
        assert {name: actual[name][i] for name in expected} == expected


def test_dual_coordinate_descent_finds_maximum_margin():
    points = np.array([[2.0, 0], [4, 1], [-2, 0], [-5, -1]])
    vectors = [(np.arange(2), point) for point in points]
    weights, bias = fit_hinge(vectors, np.array([1, 1, -1, -1]), width=2, cost=10)
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.02)


def test_log_count_ratios_are_signed_by_class_and_zero_for_uninformative_features():
    indicators = [np.array(row) for row in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = log_count_ratios(indicators, np.array([True, True, True, False]), width=4)
    assert ratios == pytest.approx([np.log(3), -np.log(3), 0, 0])


def test_classifier_generalizes_to_unseen_texts_of_any_length(spark):
    texts, labels = labelled_texts(1, 200)
    model = QualityClassifier.fit(
        documents(spark, texts), label_table(spark, enumerate(labels))
    )
    test_texts, expected = labelled_texts(2, 80)
    test_texts.append(" ".join(random_words(random.Random(3), 200_000)))
    conflicting_columns = {"score": lit(""), "result": lit(1)}
    docs = documents(spark, test_texts + EDGE_CASE_TEXTS).withColumns(
        conflicting_columns
    )
    scored = model.score(docs).orderBy("doc_id").drop("text").collect()
    assert [int(row.score >= 0.7) for row in scored[:81]] == [*expected, 1]
    assert all(0 <= row.score <= 1 and row.result == 1 for row in scored)
    assert scored[81].score == scored[82].score


def test_single_class_training_yields_smoothed_prior_and_no_rules(spark):
    docs = documents(spark, ["a", "b", "c", None])
    labels = label_table(spark, [(0, 1), (1, 1), (2, 1)])
    scores = [
        row.score for row in QualityClassifier.fit(docs, labels).score(docs).collect()
    ]
    assert scores == pytest.approx([0.8] * 4)
    assert DecisionList.fit(docs, labels).rules == ()


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = (examples.a > 0.8) | ((examples.b > 0.6) & (examples.c <= 0.3))
    rules = learn_rules(
        examples, true_labels ^ (rng.random(4000) < 0.02), min_precision=0.75
    )
    rejected = np.any(
        [
            np.all([cond.holds(examples[cond.statistic]) for cond in rule], 0)
            for rule in rules
        ],
        0,
    )
    assert (rejected == true_labels).mean() > 0.99
    assert rules[0][0] == Condition("a", True, pytest.approx(0.8, abs=0.01))
    assert sum(map(len, rules)) <= 12


def test_learned_rules_generalize_to_unseen_texts(spark):
    texts, labels = labelled_texts(1, 200)
    rules = DecisionList.fit(
        documents(spark, texts), label_table(spark, enumerate(labels))
    )
    test_texts, expected = labelled_texts(2, 80)
    results = rules.judge(documents(spark, test_texts)).orderBy("doc_id").collect()
    assert [int(row.rejected_by is None) for row in results] == expected


def test_base_thresholds_are_strict_and_first_matching_rule_is_reported(spark):
    def make_text(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    rules = DecisionList(
        (
            (Condition("symbols_per_word", True, 0.5),),
            (
                Condition("symbols_per_word", True, 0),
                Condition("upper_word_share", False, 0),
            ),
        )
    )
    cases = [
        (None, True, None),
        (make_text(49), True, None),
        (make_text(50), False, None),
        ("x " * 25 + make_text(25), False, None),
        ("x " * 26 + make_text(25), True, None),
        (make_text(50) + "#" * 26, False, "symbols_per_word > 0.5"),
        (
            make_text(50) + "#" * 25,
            False,
            "symbols_per_word > 0 and upper_word_share <= 0",
        ),
    ]
    docs = documents(spark, [case[0] for case in cases]).withColumn(
        "kept", lit("clash")
    )
    results = rules.judge(docs).orderBy("doc_id").collect()
    assert [(row.text, row.base_failed, row.rejected_by) for row in results] == cases
    assert [row.doc_id for row in results if row.kept] == [2, 3]
