"""Stored intermediate tables, and joins with a side that is usually small."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import new_run_dir

# A side of up to this many rows of a few short columns is sent to every executor.
BROADCAST_ROWS = 100_000
# Rows of whole texts for one task, and the most buckets that Spark accepts by default.
BUCKET_ROWS = 10_000
MOST_BUCKETS = 100_000


def store(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    folder = new_run_dir(df.sparkSession, "corpus")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_by(df: DataFrame, column: str) -> DataFrame:
    """Like ``store``, but dealt into buckets by ``column``.

    Later joins on that column leave these rows where they are and only move
    the other side, so wide rows are shuffled once however often they are joined.
    Bucketed files need a table; its entry in the catalog goes at once, the
    files stay.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "corpus")
    name = f"corpus_{uuid.uuid4().hex}"
    buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, df.count() // BUCKET_ROWS + 1))
    (df.repartition(buckets, column).write.option("compression", "zstd").option("path", folder)
     .bucketBy(buckets, column).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def join_small(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str) -> DataFrame:
    """Join that broadcasts ``right`` after counting it, and sorts both sides if it is too long.

    ``right`` is stored first, so that it is computed once.  The choice is not
    left to Spark, which goes by the size of the compressed files.
    """
    right = store(right)
    short = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(right.hint("broadcast" if short else "merge"), on, how)
