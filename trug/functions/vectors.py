"""Conversions between arrays, scalar columns and MLlib vectors."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join


def dense_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into a dense vector, in the given order."""
    return array_to_vector(array(*columns).cast("array<double>"))


def vector_columns(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements of a vector into named columns."""
    values = vector_to_array(F.col(vector_col))
    return [values[position].alias(name) for position, name in enumerate(names)]


def indicator_text(col: str) -> Column:
    """Format a binary vector as a string of 0s and 1s."""
    return array_join(
        vector_to_array(F.col(col)).cast("array<int>").cast("array<string>"), ""
    )
