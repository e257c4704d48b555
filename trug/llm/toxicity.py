"""A toxicity classifier trained with weak supervision.

1. Labelling functions (voters) based on hand-written lexicons and patterns vote on every document.
   If labels are available, lexicons mined from them also vote, covering the corpus's languages
   and slang.
2. A ``label_model`` estimates the voters' accuracies and correlations from the votes on all
   documents, and converts each document's votes into a posterior label.
3. A logistic regression on words and stems is fitted to those posteriors. Through co-occurrence it
   also learns terms that no voter covers. Only this classifier is needed for scoring.

See Ratner et al., "Data programming: creating large training sets, quickly" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trug.llm.examples import SampleBound, labelled_examples, sample_texts
from trug.llm.label_model import LabelModel
from trug.llm.lexicons import HitMatrix, candidate_terms, collect_hits, mine_lexicon
from trug.llm.logistic import fit_logistic, sigmoid
from trug.llm.toxicity_voters import Voters
from trug.llm.words import TokenizedTexts
from trug.llm.workers import Columns, with_text_columns
from trug.sources.scratch import materialize, scratch_scope

# Each mined lexicon holds out a different fold of the labels, so that their errors differ.
MINED_LEXICONS = 4

_WEIGHT_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression over terms, with the voters and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleBound = SampleBound(max_examples=20_000),
        voters: Voters = Voters(),
    ) -> ToxicityClassifier:
        """Train on a corpus and a possibly empty ``(doc_id, label)`` table, where 1 is toxic.

        ``limits`` caps both the labelled sample used to mine lexicons and the weakly labelled
        sample used to fit the regression. Votes are counted over all documents.
        """
        seeds = labelled_examples(docs, labels, limits)
        voters = replace(voters, lexicons={**voters.lexicons, **_mine_lexicons(seeds)})
        label_model = _fit_label_model(docs, seeds, voters)

        def predict_weak_labels(texts: pa.Array) -> Columns:
            return {
                "label": label_model.posterior(voters.votes_in(voters.ballots(texts)))
            }

        sample = sample_texts(docs, docs.select("doc_id"), limits)
        examples = materialize(
            with_text_columns(sample, predict_weak_labels, "label DOUBLE")
        )
        terms = sorted({*voters.terms, *candidate_terms(examples)})
        hits, posteriors = collect_hits(examples, terms)
        weights, bias = fit_logistic(
            hits.rows, hits.columns, hits.loads, posteriors, len(terms), _WEIGHT_PENALTY
        )
        nonzero = np.flatnonzero(weights)
        return cls(
            [terms[i] for i in nonzero], weights[nonzero], bias, voters, label_model
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or overwrite ``output_col`` with the probability that each full ``text`` is toxic.

        Rows are scored independently. A null or empty text gets the lowest possible score.
        """
        terms = self.terms
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> Columns:
            hits = HitMatrix.find(TokenizedTexts.normalized(texts), terms)
            margins = np.bincount(
                hits.rows, hits.loads * weights[hits.columns], len(texts)
            )
            return {output_col: sigmoid(margins + bias)}

        return with_text_columns(docs, score_batch, f"`{output_col}` DOUBLE")


def _mine_lexicons(seeds: DataFrame) -> dict[str, list[str]]:
    terms = candidate_terms(seeds)
    hits, labels = collect_hits(seeds, terms)
    folds = np.arange(len(labels)) % MINED_LEXICONS
    return {
        f"mined_{fold}": [
            terms[i] for i in mine_lexicon(hits, labels == 1, folds != fold)
        ]
        for fold in range(MINED_LEXICONS)
    }


def _fit_label_model(docs: DataFrame, seeds: DataFrame, voters: Voters) -> LabelModel:
    texts = docs.select("text").unionByName(
        seeds.select("text", "label"), allowMissingColumns=True
    )
    voted = with_text_columns(
        texts, lambda batch: {"ballot": voters.ballots(batch)}, "ballot LONG"
    )
    counts = (
        voted.groupBy("ballot", col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = voters.votes_in(counts["ballot"].to_numpy())
    return LabelModel.fit(votes, counts["count"].to_numpy(), counts["label"].to_numpy())
