"""CSV export and import with declared schemas.

Reading never infers types: every column is read as text, NA tokens and
empty fields become null, and values are then cast to the declared types. A
blank first header (a saved row index) takes the first declared name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA_TOKENS = ("NA", "")


def write_csv(df: DataFrame, path: str, blank_first_header: bool = False,
              python_booleans: bool = False) -> str:
    """Write ``df`` as one CSV file with a header row and no index column into
    the new folder ``path``; returns the folder. One file is meant for small
    report tables (a sweep, a cleaned sample), not for large tables."""
    out = df
    if python_booleans:
        out = out.select(*[
            F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
            if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
            for f in out.schema.fields])
    if blank_first_header:
        out = out.toDF("", *out.columns[1:])
    (out.coalesce(1).write.mode("errorifexists")
        .option("header", True).option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def _parse(c: str, dtype: T.DataType):
    text = F.trim(F.col(c))
    value = F.when(~text.isin(*NA_TOKENS), F.col(c))
    if isinstance(dtype, T.StringType):  # blanks around a text belong to it
        return F.when(~F.col(c).isin(*NA_TOKENS), F.col(c)).alias(c)
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(F.trim(value))
        return (F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
                 .otherwise(F.lit(None).cast("boolean")).alias(c))
    return value.cast(dtype).alias(c)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header row against a declared schema (by position).

    Quoted texts may hold line breaks, so each file is read by one task.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("enforceSchema", True).option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .schema(text_schema).csv(path))
    return raw.select(*[_parse(f.name, f.dataType) for f in schema.fields])
