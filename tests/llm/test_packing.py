"""Test that packing keeps every token exactly once and uses best-fit decreasing placement."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from trug.llm.corpus import tokenizer_file
from trug.llm.encoding import Encoder
from trug.llm.jobs import packing_plan
from trug.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from trug.sources.tables import create_local_dataframe

WORD_TOKENIZER = "word_bpe_49k.json"


def reference_token_ids(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr("trug.llm.memo.MAX_ENTRIES", 10)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = reference_token_ids(texts, name)
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.fixture(scope="module")
def encoder_and_library():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return Encoder(tokenizer.to_str()), tokenizer


@settings(max_examples=500)
@given(
    st.lists(
        st.text("aJsTÉªß\u030c .,!#'<|1\n\u00a0", max_size=30) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@given(st.lists(st.integers(1, 13)))
def test_places_each_piece_in_best_fit_window(lengths):
    windows, free_space = OpenWindows(13), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space if space >= length), default=13
        )
        window_id, offset = windows.place(length)
        free_space += [13] * (window_id == len(free_space))
        assert free_space[window_id] == best_fit_space == 13 - offset
        free_space[window_id] -= length


def test_packs_longest_pieces_first_and_preserves_extra_columns(spark):
    schema = "length LONG, serial STRING, shard STRING, offset STRING"
    pieces = create_local_dataframe(
        spark, [(n, "a", "b", "c") for n in (2, 3, 4, 6, 7, 8)], schema
    )
    sequences = defaultdict(list)
    for row in pack_pieces(pieces, window=10).orderBy("offset").collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        assert (row.serial, row.shard) == ("a", "b")
    assert sorted(sequences.values()) == [
        [(0, 6), (6, 4)],
        [(0, 7), (7, 3)],
        [(0, 8), (8, 2)],
    ]


def test_documents_round_trip_through_multi_shard_packing(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, rng.randint(1, 90))) for _ in range(150)
    ]
    pieces = tokenize_into_pieces(
        documents(spark, texts), tokenizer_file(WORD_TOKENIZER), 64, end_id=1
    )
    packed = pack_pieces(pieces, 64, shard_pieces=100)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }

    rebuilt = defaultdict(list)
    for piece in packed.orderBy("start").collect():
        assert piece.start % 64 == 0 and piece.start == len(rebuilt[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        rebuilt[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert rebuilt == {
        doc_id: [*ids, 1] for doc_id, ids in enumerate(reference_token_ids(texts))
    }
    total_tokens = sum(row.n_tokens for row in sequences.values())
    assert total_tokens == sum(map(len, rebuilt.values())) > 0.95 * 64 * len(sequences)
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_packing_plan_includes_rows_with_null_or_duplicate_ids(spark):
    texts = ["word " * 5000, "same", "same", None]
    doc_ids = [1, 2, 2, None]
    expected = []
    for doc_id, tokens in zip(doc_ids, reference_token_ids(texts)):
        tokens = np.array([*tokens, 1], "<u4")
        for start in range(0, len(tokens), 2048):
            piece = tokens[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(tokens)))
    plan = packing_plan(
        documents(spark, texts, doc_ids).withColumn("length", lit("clash"))
    )
    assert sorted((row[:5] for row in plan.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        OpenWindows(8).place(9)
