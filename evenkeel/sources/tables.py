"""Batch readers for the input tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from evenkeel.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


#: Tables whose rows carry text or bytes decoded per row (the CPU-heavy inputs).
DECODED_TABLES = frozenset(
    {"fleet_messages", "enriched_messages", "sns_posts", "cloud_events", "stored_objects"}
)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer input splits than slots.

    A table in one file is read by few tasks; its rows are dealt round-robin so that the decoding
    that follows uses every core. A table with a split for every slot is left as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread_rows: bool | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Parquet keeps column statistics, so filters on these columns reach the scan and only the
    selected columns are read. Tables decoded row by row are spread over all task slots when
    they arrive in fewer splits than that (see :func:`spread`); ``spread_rows`` overrides this.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
    if spread_rows is None:
        spread_rows = name in DECODED_TABLES
    return spread(df) if spread_rows else df
