"""Lexicons of terms that indicate a text class: term matching and mining from labelled examples.

A term is either a normalized word or a word prefix followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from trug.llm.arrays import flatten_lists, list_array, parent_indices, pair_counts
from trug.llm.words import TokenizedTexts
from trug.llm.workers import Columns, map_text_partitions, with_text_columns

STEM_LENGTHS = (4, 5, 7)

# A hit has weight 1 in texts of up to this many words, and sqrt(limit / length) in longer texts.
FULL_WEIGHT_WORDS = 150

# Minimum Wilson lower bound (at two standard errors) on a candidate term's precision, i.e. the
# fraction of its weighted hits that occur in positive texts.
MIN_PRECISION_BOUND = 0.3
_STANDARD_ERRORS = 2
_DOMINANT_TERM_SHARE = 0.95

# Mining targets this load (weighted hit count) for each positive text, and penalizes load on
# negative texts by the cost factor.
_TARGET_LOAD = 2.0
_FALSE_HIT_COST = 2.0


@dataclass(frozen=True)
class HitMatrix:
    """A sparse document-term matrix in COO format. ``loads`` holds the weighted hit counts."""

    rows: np.ndarray
    columns: np.ndarray
    loads: np.ndarray

    @classmethod
    def find(cls, words: TokenizedTexts, terms: Sequence[str]) -> HitMatrix:
        positions, columns = term_positions(words, terms)
        rows, columns, counts = pair_counts(words.rows[positions], columns)
        return cls(rows, columns, counts * hit_weights(words)[rows])


def hit_weights(words: TokenizedTexts) -> np.ndarray:
    """Return each text's weight per hit, down-weighting long texts to limit chance matches."""
    return np.sqrt(FULL_WEIGHT_WORDS / words.lengths.clip(FULL_WEIGHT_WORDS))


def term_positions(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of every match. ``terms`` must be distinct."""
    term_array = pa.array(terms, words.vocabulary.type)
    positions, columns = [], []
    for form in _words_and_stems(words.vocabulary):
        term_indices = (
            pc.index_in(form, term_array).fill_null(-1).to_numpy()[words.codes]
        )
        positions.append(np.flatnonzero(term_indices >= 0))
        columns.append(term_indices[positions[-1]])
    return np.concatenate(positions), np.concatenate(columns)


def candidate_terms(examples: DataFrame) -> list[str]:
    """Return the terms whose Wilson lower bound on precision meets the threshold, highest first.

    ``examples`` is a bounded sample with a ``label`` between 0 and 1. Consecutive repeats of a
    word count once; otherwise any repeated word would look predictive.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TokenizedTexts.normalized(batch["text"])
            labels = batch["label"].to_numpy()
            for form in _words_and_stems(words.vocabulary):
                terms = form.dictionary_encode(null_encoding="encode")
                codes = terms.indices.to_numpy()[words.codes[~words.echoes]]
                rows, codes, hits = pair_counts(words.rows[~words.echoes], codes)
                loads = np.minimum(hits * hit_weights(words)[rows], _TARGET_LOAD)
                yield {
                    "term": terms.dictionary,
                    "load": np.bincount(codes, loads),
                    "positive": np.bincount(codes, loads * labels[rows]),
                }

    schema = "term STRING, load DOUBLE, positive DOUBLE"
    counts = map_text_partitions(
        examples.select("text", "label"), count_terms, schema
    ).dropna()
    load = F.sum("load")
    positive = F.sum("positive")
    z = _STANDARD_ERRORS
    margin = z * sqrt(positive * (load - positive) / load + z * z / 4)
    lower_bound = F.round((positive + z * z / 2 - margin) / (load + z * z), 9)
    term_bounds = counts.groupBy("term").agg(
        lower_bound.alias("bound"), load.alias("load")
    )
    candidates = term_bounds.filter(col("bound") >= MIN_PRECISION_BOUND).toArrow()
    candidates = candidates.sort_by([("bound", "descending"), ("term", "ascending")])
    return _drop_redundant_stems(
        dict(zip(candidates["term"].to_pylist(), candidates["load"].to_pylist()))
    )


def collect_hits(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[HitMatrix, np.ndarray]:
    """Collect the hits and labels of a bounded ``(rank, text, label)`` sample, ordered by rank."""

    def find_hits(texts: pa.Array) -> Columns:
        hits = HitMatrix.find(TokenizedTexts.normalized(texts), terms)
        counts = np.bincount(hits.rows, minlength=len(texts))
        return {
            "terms": list_array(hits.columns, counts),
            "loads": list_array(hits.loads, counts),
        }

    hits_df = with_text_columns(
        examples, find_hits, "terms ARRAY<INT>, loads ARRAY<DOUBLE>"
    )
    table = hits_df.select("rank", "label", "terms", "loads").toArrow().sort_by("rank")
    columns, lengths = flatten_lists(table["terms"])
    hits = HitMatrix(parent_indices(lengths), columns, flatten_lists(table["loads"])[0])
    return hits, table["label"].to_numpy()


def mine_lexicon(
    hits: HitMatrix, is_positive: np.ndarray, is_eligible: np.ndarray
) -> list[int]:
    """Greedily select terms that cover the eligible positive texts and avoid eligible negatives.

    A fully covered text adds no gain for later terms, which excludes the neutral words of a heavily
    duplicated positive text. Selection stops when no term's net gain reaches ``_TARGET_LOAD``.
    """
    residual = np.where(is_positive & is_eligible, _TARGET_LOAD, 0)
    false_hit_loads = (
        np.minimum(hits.loads, _TARGET_LOAD) * (~is_positive & is_eligible)[hits.rows]
    )
    costs = _FALSE_HIT_COST * np.bincount(hits.columns, false_hit_loads, 1)
    selected = []
    while True:
        gains = (
            np.bincount(hits.columns, np.minimum(hits.loads, residual[hits.rows]), 1)
            - costs
        )
        gains[selected] = 0
        best_term = int(np.argmax(gains))
        if gains[best_term] < _TARGET_LOAD:
            return selected
        selected.append(best_term)
        mask = hits.columns == best_term
        residual[hits.rows[mask]] = (residual[hits.rows[mask]] - hits.loads[mask]).clip(
            0
        )


def _drop_redundant_stems(loads: dict[str, float]) -> list[str]:
    """Drop a stem like ``path*`` if one narrower term like ``pathetic`` has nearly all its load."""
    redundant_stems = {
        stem
        for term, load in loads.items()
        for stem in {f"{term[:length]}*" for length in STEM_LENGTHS} - {term}
        if load >= _DOMINANT_TERM_SHARE * loads.get(stem, np.inf)
    }
    return [term for term in loads if term not in redundant_stems]


def _words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null where a word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
