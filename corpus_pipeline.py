"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage. The two quality stages train on the labelled
documents of the full corpus, since upstream filtering removes the negative examples.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trug.llm.corpus import Corpus
from trug.llm.decontamination import decontaminate
from trug.llm.jaccard_join import drop_near_duplicates
from trug.llm.jobs import MIN_QUALITY, packing_plan
from trug.llm.quality_classifier import QualityClassifier
from trug.llm.quality_rules import DecisionList
from trug.llm.shingles import Similarity
from trug.llm.workers import filter_by_text
from trug.sources.scratch import create_scratch_dir, scratch_scope


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    corpus = Corpus(spark, sf_dir)
    classifier = QualityClassifier.fit(
        corpus.documents, corpus.training_labels("quality")
    )
    return filter_by_text(docs, classifier.score, col("score") >= MIN_QUALITY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and the learned rules. Empty texts fail."""
    corpus = Corpus(spark, sf_dir)
    rules = DecisionList.fit(corpus.documents, corpus.training_labels("quality"))
    return filter_by_text(docs, rules.judge, col("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an exact or fuzzy match of a benchmark item."""
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return one row per piece."""
    return packing_plan(docs, sequences_dir=sequences_dir)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet.

    The filters preserve rows and any extra columns, and every stage accepts empty input. A stage's
    intermediate tables are deleted once the next stage's output is written. If ``sequences_dir``
    is set, the padded sequences are also written to that new directory as Parquet.
    """
    docs = Corpus(spark, sf_dir).documents
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = create_scratch_dir(spark)
        options = {"sequences_dir": sequences_dir} if stage is pack else {}
        with scratch_scope():
            result = stage(spark, docs, sf_dir, **options)
            result.write.parquet(stage_dir.path, mode="append")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
