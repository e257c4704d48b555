"""Export results as plain files for downstream tools."""

from pyspark.sql import DataFrame

# Options that let each format round-trip all values without loss.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


def export(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame to ``path``, which must not exist yet, and read it back."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"the format must be one of {', '.join(FORMAT_OPTIONS)}")
    options = FORMAT_OPTIONS[file_format]
    df.write.format(file_format).options(**options).save(path)
    return df.sparkSession.read.load(path, file_format, df.schema, **options)
