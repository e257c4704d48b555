"""Test that prefix token counts match tokenizing each prefix separately."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_TEXTS, documents
from trug.llm.corpus import tokenizer_file
from trug.llm.jobs import document_token_counts
from trug.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)

MODEL = tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)
COUNTER = PrefixCounter(Path(MODEL).read_bytes())


def reference_prefix_counts(text):
    return [len(REFERENCE_TOKENIZER.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300)
@given(
    st.lists(
        st.text("aeinrst  \n=-.1é漢▁", max_size=60) | st.text(max_size=20), min_size=1
    )
)
def test_prefix_counts_match_reference_tokenizer(texts):
    counts, _ = COUNTER.prefix_counts(pa.array(texts))
    assert counts.tolist() == [
        count for text in texts for count in reference_prefix_counts(text)
    ]


def test_budget_and_truncation_lookups_match_prefix_counts(spark):
    texts = [*EDGE_CASE_TEXTS, *["the quick international organization of things"] * 2]
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "n_tokens", lit("clash")
    )
    token_counts = count_tokens(docs, MODEL, budget=4, keep_prefix_counts=True)
    prefix_col = col("prefix_tokens")
    lookups = {
        "at_nine": tokens_in_prefix(prefix_col, 9),
        "fit": longest_prefix_within(prefix_col, 4),
    }
    rows = token_counts.withColumns(lookups).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = reference_prefix_counts(row.text or "")
        max_length = max(length for length, count in enumerate(counts) if count <= 4)
        assert row.prefix_tokens == counts
        assert (row.n_tokens, row.fit_chars, row.fit_tokens) == (
            counts[-1],
            max_length,
            counts[max_length],
        )
        assert (row.at_nine, row.fit) == (counts[:10][-1], max_length)


def test_longer_prefix_can_have_fewer_tokens():
    counts = COUNTER.prefix_counts(pa.array(["international"]))[0]
    assert counts[-1] == 1 < counts.max()


def test_counts_tokens_in_long_text_without_split_points():
    text = "inter" * 20_000
    assert COUNTER.prefix_counts(pa.array([text]))[0][-1] == len(
        REFERENCE_TOKENIZER.encode(text)
    )


def test_job_matches_reference_tokenizer_on_sample_corpus(spark, small_shop):
    expected = {}
    for row in pq.read_table(f"{small_shop}/documents.parquet").to_pylist():
        count = len(REFERENCE_TOKENIZER.encode(row["text"]))
        expected[row["doc_id"]] = (len(row["text"].encode()), count, count > 4096)
    actual = document_token_counts(spark, small_shop).collect()
    assert {
        row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit) for row in actual
    } == expected
