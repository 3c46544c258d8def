"""Text files as numbered lines, the input of the label map and class map parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a small text file (a lookup file of fixed size, such as a label map).

    The file is read whole, so its lines keep their order; numbering starts at 1. A final
    newline does not add an empty last line.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line")
    ).select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
