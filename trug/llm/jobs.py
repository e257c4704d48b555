"""Jobs that run each corpus operator on a full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    when,
)

from trug.llm import decontamination, host_reputation, packing, token_counts, warc
from trug.llm.corpus import LABEL_FOLDS, Corpus, tokenizer_file
from trug.llm.examples import SampleBound, is_held_out
from trug.llm.host_reputation import Tolerance
from trug.llm.jaccard_join import JaccardJoin
from trug.llm.language_model import LanguageModel, TreeShape
from trug.llm.quality_classifier import QualityClassifier
from trug.llm.quality_rules import DecisionList
from trug.llm.shingles import Similarity
from trug.llm.toxicity import ToxicityClassifier
from trug.llm.urls import ALLOW, BLOCK, UrlRule
from trug.llm.workers import sanitize_text
from trug.sources.scratch import materialize, create_scratch_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3

# One in TEXT_FOLDS documents is held out from language model training.
TEXT_FOLDS = 7

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    window: int = WINDOW,
    sequences_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences with little padding, returning one row per piece.

    If ``sequences_dir`` is set, also write the padded sequences to that new directory as Parquet.
    """
    return packing_plan(
        Corpus(spark, data_dir).documents, tokenizer, window, sequences_dir
    )


def packing_plan(
    docs: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    window: int = WINDOW,
    sequences_dir: str | None = None,
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum of its token ids.

    If ``sequences_dir`` is set, also write the assembled sequences there. It must not exist yet.
    """
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file(tokenizer), window, END_ID
    )
    packed = packing.pack_pieces(pieces, window)
    if sequences_dir:
        packed = materialize(packed)
        packing.assemble_sequences(packed, window).write.parquet(sequences_dir)
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, similarity: Similarity = Similarity(4, 0.85)
) -> DataFrame:
    """Label each document with the lowest id in its cluster of exact and near duplicates."""
    return JaccardJoin.of(Corpus(spark, data_dir).documents, similarity).components()


def quality_scores(
    spark: SparkSession, data_dir: str, bound: SampleBound = SampleBound()
) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    classifier = QualityClassifier.fit(
        corpus.documents, corpus.training_labels("quality"), bound
    )
    return _predictions(
        classifier.score(corpus.documents.select("doc_id", "text")), MIN_QUALITY
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, bound: SampleBound = SampleBound()
) -> DataFrame:
    """Compute quality metrics and flag whether each document passes base and learned rules."""
    corpus = Corpus(spark, data_dir)
    rules = DecisionList.fit(corpus.documents, corpus.training_labels("quality"), bound)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = rules.judge(corpus.documents.select("doc_id", "text"))
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "rejected_by")


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read back and index the records.

    If ``archive_dir`` is not set, the archives are temporary and last until the application ends.
    """
    output_dir = archive_dir or f"{create_scratch_dir(spark).path}/archives"
    warc.write_archives(Corpus(spark, data_dir).pages, output_dir)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, output_dir).records.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are unlabelled, so labels come from a spam and junk heuristic.
    """
    pages = Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    is_bad = host_reputation.heuristic_spam_label(col("url"), col("html"))
    verdicts = host_reputation.filter_urls(pages, is_bad, URL_RULES, tolerance)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_bound"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's tokens and the characters that fit within the token limit."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    with_sizes = docs.withColumn("n_bytes", octet_length(sanitize_text()).cast("long"))
    with_counts = token_counts.count_tokens(
        with_sizes, tokenizer_file(tokenizer), limit
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    bound: SampleBound = SampleBound(max_examples=20_000),
) -> DataFrame:
    """Score the toxicity of every document, holding out a quarter of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    classifier = ToxicityClassifier.fit(
        corpus.documents, corpus.training_labels("toxic"), bound
    )
    return _predictions(
        classifier.score(corpus.documents.select("doc_id", "text")), MIN_TOXICITY
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_rate: float = decontamination.ERROR_RATE
) -> DataFrame:
    """Flag whether each document contains benchmark items, and report the closest match."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    doc_matches = decontamination.with_matches(docs, corpus.benchmark, error_rate)
    closest_match = array_min(arrays_zip("matches.distance", "matches.item_id"))
    return doc_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("distance"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    held_out = is_held_out(TEXT_FOLDS)
    model = LanguageModel.fit(docs.filter(~held_out), shape)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(LABEL_FOLDS).alias("held_out"), "score", predicted
    )


JOBS = {
    job.__name__: job
    for job in (
        pack_documents,
        near_duplicate_components,
        quality_scores,
        quality_verdicts,
        archive_pages,
        url_verdicts,
        document_token_counts,
        toxicity_scores,
        benchmark_contamination,
        language_model_scores,
    )
}
