"""PCA projection of feature vectors for visualizing customers."""

from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trug.functions.vectors import vector_columns


def component_names(num_components: int) -> list[str]:
    return [f"pc{number}" for number in range(1, num_components + 1)]


def with_principal_components(df: DataFrame, num_components: int = 2) -> DataFrame:
    """Project the uncentred ``features`` onto their principal components as ``pc1``, ``pc2``, etc.

    With fewer than two rows, PCA is undefined and the columns are zero. Fitting needs memory
    quadratic in the vector size, so it suits product groups and measures rather than varieties.
    """
    names = component_names(num_components)
    if len(df.select("features").take(2)) < 2:
        return df.withColumns(dict.fromkeys(names, lit(0.0)))
    model = PCA(k=num_components, inputCol="features", outputCol="_components").fit(df)
    return model.transform(df).select(
        *df.columns, *vector_columns("_components", names)
    )
