"""Test the join and sampling helpers shared by the operators."""

import pytest

from tests.llm.texts import documents, label_table
from tests.sql import rows
from trug.llm.examples import SampleBound, labelled_examples
from trug.llm.joins import filter_by_ids


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_ids_are_broadcast_only_below_the_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("trug.llm.joins.MAX_BROADCAST_BYTES", limit)
    result = filter_by_ids(
        documents(spark, list("abc")), documents(spark, list("xy")), "left_anti"
    )
    assert result.collect() == [(2, "c")]
    assert (
        "Broadcast" in result._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_labelled_examples_drop_invalid_labels_and_duplicates(spark):
    docs = documents(spark, ["a", "a", "b", "c", None, "e"], [1, 1, 2, 3, 4, None])
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (None, 1),
    ]
    examples = labelled_examples(docs, label_table(spark, labels), SampleBound())
    assert rows(examples.select("text", "label")) == [("", 0), ("a", 1)]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [f"{doc_id:010}" for doc_id in range(100)])
    labels = label_table(spark, [(doc_id, 1) for doc_id in range(100)])
    by_rows = rows(labelled_examples(docs, labels, SampleBound(max_examples=7)))
    by_bytes = labelled_examples(
        docs.repartition(5), labels, SampleBound(max_example_bytes=79)
    )
    assert len(by_rows) == 7 and rows(by_bytes) == by_rows
