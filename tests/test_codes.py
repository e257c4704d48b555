"""Dictionary-encoded labels produce the same baskets as string labels after decoding."""

import pytest

from trug.operators.baskets import build_baskets
from trug.operators.codes import DictionaryEncoder
from trug.sources.tables import create_local_dataframe

# Synthetic labels; the last two are deliberately not valid UTF-8.
LABELS = [
    *map(
        str.encode,
        ["", " ", "a", "A", "a|b", "\xe9", "e\u0301", "\uffff", "\U0001f339"],
    ),
    None,
    b"\xff",
    b"\xfe",
]


@pytest.mark.parametrize(
    ("bound", "value", "label_type"),
    [
        ("MAX_CODES", 11, "smallint"),
        ("MAX_CODES", 10, "string"),
        ("MAX_BYTES", 10, "string"),
    ],
)
def test_round_trip_preserves_labels_and_order(
    spark, monkeypatch, bound, value, label_type
):
    monkeypatch.setattr(f"trug.operators.codes.{bound}", value)
    data = [(step, label) for step in (1, 1, 2, 3) for label in LABELS[::-step]] + [
        (4, None)
    ]
    lines = create_local_dataframe(spark, data, "purchase BIGINT, label BINARY")
    lines = lines.selectExpr("purchase", "CAST(label AS STRING) AS label")
    encoder = DictionaryEncoder.of(lines, "label")
    assert dict(encoder.encode(lines).dtypes) == {
        "purchase": "bigint",
        "label": label_type,
    }
    baskets = encoder.decode(build_baskets(encoder.encode(lines)))
    assert baskets.count() == baskets.intersect(build_baskets(lines)).count() == 4
