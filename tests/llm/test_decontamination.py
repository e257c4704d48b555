"""Test that benchmark items match if and only if they are within the edit distance limit."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from trug.llm.decontamination import (
    PieceIndex,
    find_best_match,
    decontaminate,
    with_matches,
)
from trug.sources.tables import create_local_dataframe

BENCHMARK = "item_id LONG, text STRING"


def edit_distance_row(pattern, text, anywhere=True):
    """Return the last row of the edit distance matrix."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    row = edit_distance_row(pattern, text)
    assert find_best_match(pattern, text) == (min(row), row.index(min(row)))


@given(
    st.lists(st.text("abc", max_size=22), max_size=4),
    st.lists(st.text("abc", max_size=70), min_size=1, max_size=4),
    st.sampled_from([0, 20, 35, 60]),
)
def test_piece_index_finds_all_matches_within_error_rate(items, texts, error_pct):
    item_texts = pa.array([" ".join(item) for item in items], pa.string())
    index = PieceIndex(
        pa.table({"item_id": range(len(items)), "text": item_texts}), error_pct / 100
    )
    for text, matches in zip(
        texts, index.search(pa.array([" ".join(text) for text in texts]))
    ):
        min_distances = {
            i: min(edit_distance_row(item, text))
            for i, item in enumerate(items)
            if item
        }
        expected = {
            i: dist
            for i, dist in min_distances.items()
            if dist <= len(items[i]) * error_pct // 100
        }
        assert {match[0]: match[1] for match in matches} == expected
        for item_id, distance, _, start, end in matches:
            assert (
                edit_distance_row(items[item_id], text[start:end], anywhere=False)[-1]
                == distance
            )


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_finds_edited_and_reformatted_items_regardless_of_block_size(
    spark, block_bytes
):
    question = "What is the boiling point of water at sea level?"
    items = [
        (1, question),
        (1, question),
        (2, "水は何度で沸騰しますか"),
        (3, None),
        (4, " ?! "),
    ]
    texts = [
        "Quiz: “WHAT is the boiling-point of\nwater, at sea\u00a0level”",
        "what is the melting point of ice at sea level",
        "what is a melting point of ice at sea level",
        " ".join(random_words(random.Random(1), 300_000))
        + f" {question} 問：水は何度で沸騰しますか。",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns({"matches": lit(0), "found": lit(1)})
    result = with_matches(
        docs, create_local_dataframe(spark, items, BENCHMARK), block_bytes=block_bytes
    )
    rows = result.filter("found = 1").select("doc_id", "matches").collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: row.matches for row in rows if row.matches} == {
        0: [(1, 0, 10, 1, 11)],
        1: [(1, 2, 10, 0, 10)],
        3: [(1, 0, 10, 300_000, 300_010), (2, 0, 11, 300_011, 300_022)],
    }


def test_preserves_clean_rows_with_null_or_duplicate_ids(spark):
    docs = documents(spark, ["a leak here", "clean", "clean", None], [None, None, 1, 1])
    benchmark = create_local_dataframe(spark, [(None, "A leak")], BENCHMARK)
    clean_docs = decontaminate(docs.withColumn("matches", lit(9)), benchmark)
    assert clean_docs.collect() == [(None, "clean", 9), (1, "clean", 9), (1, None, 9)]
