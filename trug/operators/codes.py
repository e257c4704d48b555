"""Dictionary encoding of repeated strings as two-byte codes, for cheaper sorts and shuffles."""

from __future__ import annotations

from base64 import b64encode
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, length, transform

from trug.functions.expressions import nested_literal
from trug.operators.relational import lookup, unique_column_name
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import create_local_dataframe

# The dictionary is broadcast, so a column that exceeds either limit is left unencoded.
MAX_CODES = 1 << 15
MAX_BYTES = 1 << 21


@dataclass(frozen=True)
class DictionaryEncoder:
    """Dictionary encoder for a string column.

    ``texts`` holds the sorted distinct values, or is empty if encoding is skipped. Each code is
    its value's index, so encoding preserves sort order. Values are stored as bytes, which also
    preserves strings that are not valid UTF-8.
    """

    column: str
    texts: list[bytes]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DictionaryEncoder:
        """Build an encoder for ``column``. ``df`` must return the same rows on every read."""
        with scratch_scope():
            values = df.select(column).dropna().distinct()
            values = materialize(
                values.select(col(column).cast("binary").alias("text"))
            )
            count, total_bytes = values.agg(F.count("*"), F.sum(length("text"))).first()
            within_limits = 0 < count <= MAX_CODES and total_bytes <= MAX_BYTES
            return cls(
                column,
                (
                    sorted(bytes(row.text) for row in values.collect())
                    if within_limits
                    else []
                ),
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the column's strings with codes. The encoder must have been built from these rows."""
        if not self.texts:
            return df
        code_col = unique_column_name(df, "code")
        mapping = create_local_dataframe(
            df.sparkSession, enumerate(self.texts), "code SMALLINT, text BINARY"
        )
        mapping = mapping.withColumn("text", col("text").cast("string")).toDF(
            code_col, self.column
        )
        encoded = lookup(df, broadcast(mapping), [self.column], "left")
        return encoded.withColumn(self.column, col(code_col)).drop(code_col)

    def decode(self, baskets: DataFrame) -> DataFrame:
        """Replace the codes in ``items`` with their original strings."""
        if not self.texts:
            return baskets
        dictionary = nested_literal(
            [b64encode(value).decode() for value in self.texts], "ARRAY<BINARY>"
        )
        items = transform("items", lambda code: get(dictionary, code).cast("string"))
        return baskets.withColumn("items", items)
