"""Interpretable quality rules, learned from labelled documents by sequential covering.

A rule is a conjunction of thresholds on the ratio features in ``text_statistics``. It is grown on
two thirds of the examples by greedily adding the condition with the highest FOIL gain, and pruned
on the remaining third. Covered examples are then removed before the next rule is learned. See
Cohen, "Fast effective rule induction" (1995). The rules compile to one Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from trug.llm.examples import SampleBound, labelled_examples
from trug.llm.text_statistics import SHARES, share, with_statistics
from trug.sources.scratch import scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a ratio feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, in evaluation order."""

    rules: tuple[Rule, ...]

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleBound = SampleBound(),
        min_precision: float = 0.75,
    ) -> DecisionList:
        """Fit rules to ``(doc_id, label)``, where 1 is good, on a sample capped by ``limits``.

        Training stops at the first rule whose smoothed precision is below ``min_precision``.
        If either class is missing, the list is empty and rejects nothing.
        """
        stats_df = with_statistics(labelled_examples(docs, labels, limits))
        ratios = [share(name).alias(name) for name in SHARES]
        examples = (
            stats_df.select("rank", "label", *ratios)
            .toArrow()
            .sort_by("rank")
            .to_pandas()
        )
        return cls(
            learn_rules(examples[list(SHARES)], examples["label"] == 0, min_precision)
        )

    def first_match(self) -> Column:
        """Return the first matching rule as a string, or null. Requires the statistics columns."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(and_, [cond.holds(share(cond.statistic)) for cond in rule])
            case_expr = case_expr.when(matches, " and ".join(map(str, rule)))
        return case_expr

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the text statistics, ``base_failed``, ``rejected_by`` (a rule or null) and ``kept``.

        A text fails the base check if it has fewer than ``MIN_WORDS`` words (including null and
        empty texts) or more than ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. It
        is kept if it passes the base check and matches no rule. Rows are evaluated independently,
        and existing columns with the same names are overwritten.
        """
        words = col("n_words")
        failed = (words < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
        )
        check_columns = {"base_failed": failed, "rejected_by": self.first_match()}
        checked_df = with_statistics(docs).withColumns(check_columns)
        return checked_df.withColumn(
            "kept", ~col("base_failed") & col("rejected_by").isNull()
        )


def learn_rules(
    examples: pd.DataFrame, is_bad: pd.Series, min_precision: float
) -> tuple[Rule, ...]:
    """Learn rules on the feature columns that cover the bad examples. Expects shuffled input."""
    rules = []
    while is_bad.any():
        is_holdout = is_bad.groupby(is_bad).cumcount() % 3 == 2
        unpruned_rule = _grow_rule(
            examples[~is_holdout], is_bad[~is_holdout].to_numpy()
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, examples[is_holdout], is_bad[is_holdout].to_numpy()
        )
        covered = _covers(rule, examples)
        if _precision(is_bad[covered].to_numpy()) < min_precision:
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return tuple(rules)


def _grow_rule(examples: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Add conditions until only bad examples are covered or no condition has positive gain."""
    rule = ()
    while not is_bad.all():
        candidates = [
            _best_threshold(feature, above, examples[feature].to_numpy(), is_bad)
            for feature in examples
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = _covers((condition,), examples)
        examples, is_bad = examples[covered], is_bad[covered]
    return rule


def _best_threshold(
    feature: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find the midpoint split with the highest gain. Its score uses gap width as a tiebreaker."""
    order = np.argsort(-values if above else values)
    sorted_values = values[order]
    split_indices = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    if not len(split_indices):
        return (0.0, 0.0), None
    bad_counts = np.cumsum(is_bad[order])[split_indices]
    gains = bad_counts * np.log2(
        bad_counts.clip(1) / (split_indices + 1) / is_bad.mean()
    )
    best_index = split_indices[np.argmax(gains)]
    last_covered = sorted_values[best_index]
    first_uncovered = sorted_values[best_index + 1]
    score = round(gains.max(), 9), abs(last_covered - first_uncovered) / values.std()
    return score, Condition(feature, above, float(last_covered + first_uncovered) / 2)


def _prune_rule(rule: Rule, examples: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the highest precision on the holdout examples."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes, key=lambda prefix: _precision(is_bad[_covers(prefix, examples)])
    )


def _covers(rule: Rule, examples: pd.DataFrame) -> np.ndarray:
    return reduce(
        and_, [cond.holds(examples[cond.statistic].to_numpy()) for cond in rule]
    )


def _precision(is_bad: np.ndarray) -> float:
    return (is_bad.sum() + 1) / (len(is_bad) + 2)
