"""Helpers around joins with lookup tables.

The joins themselves are plain DataFrame joins: Spark broadcasts a side whose size in bytes is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, splitting partitions of hot
keys while it runs (``spark.sql.adaptive.skewJoin.enabled``). A lookup side that is computed first
is written with :func:`materialize`, so that Spark knows its true size.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.plans.workspace import run_folder


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it as a table under the session's shared folder
    (``spark.checkpoint.dir``, else the warehouse) and read it back, cutting its lineage.

    One job computes and writes; the written table survives the loss of executors and Spark
    knows its size in bytes. The table is removed when the application ends. With ``by``, rows
    are written in buckets of that column, so that grouping by it later moves none of them.
    """
    spark = df.sparkSession
    path = run_folder(spark, "table")
    if by is None:
        df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"buckets_{uuid.uuid4().hex}"
        df.repartition(buckets, by).write.bucketBy(buckets, by).saveAsTable(
            name, format="parquet", path=path
        )
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry only: the files are external to it
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return table


def ensure_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when a key of ``df`` has more than one row, naming every such key."""
    repeated = df.groupBy(*keys).count().filter("count > 1").select(*keys).collect()
    if repeated:
        names = sorted((tuple(r) for r in repeated), key=str)
        raise ValueError(f"{what}: more than one row for {', '.join(keys)} {names}")
