"""Test the corpus jobs and the pipeline end to end."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import labelled_texts, in_held_out_fold, random_words
from tests.sql import assert_matches
from trug.cli import build_parser, job_arguments, main
from trug.llm import jobs, jobs_sql
from trug.llm.corpus import Corpus
from trug.llm.shingles import Similarity

TABLES = ("documents", "labels", "benchmark", "pages")


def write_corpus(output_dir, reference_dir, **tables):
    """Write a corpus with the given rows, using the table schemas in ``reference_dir``."""
    for name in TABLES:
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", ["near_duplicate_components", "archive_pages"])
def test_job_matches_reference_sql(spark, small_shop, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{small_shop}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(jobs_sql, f"{name.upper()}_SQL"))
    assert assert_matches(jobs.JOBS[name](spark, small_shop), expected) > 0


@pytest.mark.parametrize(
    ("job", "kind"), [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")]
)
def test_held_out_accuracy_and_per_class_recall(spark, data_root, job, kind):
    scored = job(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert scored.held_out.tolist() == [
        in_held_out_fold(doc_id, 4) for doc_id in scored.doc_id
    ]
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    test_set = scored[scored.held_out].merge(labels)
    is_correct = test_set.predicted == test_set[kind]
    # Allow for label noise: 5% of the documents labelled toxic have no toxic content.
    assert (
        is_correct.mean() > 0.99
        and is_correct.groupby(test_set[kind]).mean().min() > 0.92
    )


def test_training_labels_exclude_held_out_fold(spark, small_shop):
    all_ids = pq.read_table(f"{small_shop}/labels.parquet")["doc_id"].to_pylist()
    train_ids = [
        row.doc_id
        for row in Corpus(spark, small_shop).training_labels("toxic").collect()
    ]
    assert (
        train_ids
        == [doc_id for doc_id in all_ids if not in_held_out_fold(doc_id, 4)]
        != all_ids
    )


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, small_shop, job):
    assert job(spark, write_corpus(tmp_path, small_shop)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, small_shop):
    texts, labels = labelled_texts(1, 200)
    rng = random.Random(2)
    benchmark_item = " ".join(random_words(rng, 30))
    texts_to_drop = [
        " ".join(random_words(rng, 49)),
        texts[1],
        texts[2] + " ba",
        " ".join([*random_words(rng, 100), benchmark_item]),
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        small_shop,
        documents=[*enumerate(texts + texts_to_drop), (3, texts[3])],
        labels=list(enumerate(labels)),
        benchmark=[(1, benchmark_item)],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    expected_ids = [doc_id for doc_id, label in enumerate(labels) if label]
    assert sorted(row.doc_id for row in pieces if row.start == 0) == expected_ids


@pytest.mark.parametrize("job", [jobs.pack_documents, corpus_pipeline.run])
def test_written_sequences_match_packing_plan(spark, small_shop, out_dir, job):
    pieces = job(spark, small_shop, sequences_dir=out_dir).collect()
    sequences = {row.sequence_id: row for row in spark.read.parquet(out_dir).collect()}
    assert (
        sum(row.n_tokens for row in sequences.values())
        == sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else jobs.WINDOW - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == bytes(4 * padding)


def test_grouped_settings_are_exposed_as_cli_flags():
    command = ["near_duplicate_components", "data", "--threshold", "0.9"]
    flags = vars(build_parser(jobs.JOBS).parse_args(command))
    assert job_arguments(jobs.JOBS[command[0]], flags) == {
        "similarity": Similarity(4, 0.9)
    }


def test_corpus_job_runs_from_cli(spark, small_shop, capsys):
    main(["benchmark_contamination", small_shop, "--error-rate", "0.1"], jobs.JOBS)
    assert "contaminated" in capsys.readouterr().out
