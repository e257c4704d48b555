"""Corpus table readers and tokenizer path resolution."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trug.llm.examples import is_held_out

# One in LABEL_FOLDS documents is held out from classifier training.
LABEL_FOLDS = 4


@dataclass(frozen=True)
class Corpus:
    """A corpus directory with one Parquet file or subdirectory per table."""

    spark: SparkSession
    data_dir: str

    @property
    def documents(self) -> DataFrame:
        """Documents table with ``doc_id``, ``text`` and any additional columns."""
        return self._table("documents")

    @property
    def pages(self) -> DataFrame:
        """Web pages table with ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must not appear in the training data."""
        return self._table("benchmark")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return ``(doc_id, label)`` for one column of ``labels``, excluding the held-out fold."""
        train_df = self._table("labels").filter(~is_held_out(LABEL_FOLDS))
        return train_df.select("doc_id", col(label_col).alias("label"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Resolve a bare tokenizer file name against ``TOKENIZER_DIR``. Return other paths as is."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
