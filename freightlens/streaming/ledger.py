"""Per-epoch outputs that make ``foreachBatch`` sinks idempotent.

Structured Streaming may run a micro-batch (epoch) again after a failure,
with the same input.  Every output of epoch ``N`` is therefore written to
its own ``epoch=N`` folder, replacing whatever a failed attempt left.
Together with the stream's checkpoint and the list of applied ``seq``
values this applies each ``seq`` exactly once across retries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write (or rewrite) the epoch's part of ``folder``."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/epoch={epoch}")


def read_all(spark: SparkSession, folder: str, schema) -> DataFrame:
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).select(*[f.name for f in schema.fields])


def completed_epochs(spark: SparkSession, folder: str) -> list[int]:
    if not _exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def not_yet_applied(spark: SparkSession, requests: DataFrame, done: str) -> DataFrame:
    """``requests`` once per ``seq``, without those that an earlier batch applied.

    ``done`` lists the applied ``seq`` values; only the range that the requests
    span is read from it, so no memory of all requests is kept.
    """
    requests = requests.dropDuplicates(["seq"])
    if not completed_epochs(spark, done):
        return requests
    first, last = requests.agg(F.min("seq"), F.max("seq")).head()
    applied = spark.read.parquet(done).where(F.col("seq").between(first, last)).select("seq")
    return requests.join(applied, "seq", "left_anti").select(requests.columns)


def apply_in_order(spark: SparkSession, requests: DataFrame, state: str, done: str,
                   apply: Callable[[DataFrame, int], None]) -> None:
    """Read the stream of ``requests`` to its present end, then apply what is new as one batch.

    Files may arrive out of ``seq`` order, so micro-batches are only kept at
    first.  At the end of the log a batch of all that is waiting is fixed and
    given to ``apply`` with its number; ``apply`` writes its ``seq`` values to
    that epoch of the folder ``done`` last.  The batch is stored without copies
    first, as ``apply`` reads it many times.  A batch that was interrupted is
    finished first, with the same requests.  A request that arrives after a
    batch with higher ``seq`` values was applied comes after that batch.
    """
    arrived, batches, stored = f"{state}/arrived", f"{state}/batches", f"{state}/requests"

    def finish() -> None:
        fixed, finished = completed_epochs(spark, batches), set(completed_epochs(spark, done))
        for before, last in zip([-1, *fixed], fixed):
            if last not in finished:
                if last not in completed_epochs(spark, stored):
                    rows = spark.read.parquet(arrived).where((F.col("epoch") > before) & (F.col("epoch") <= last))
                    write_epoch(not_yet_applied(spark, rows.drop("epoch"), done), stored, last)
                apply(spark.read.schema(requests.schema).parquet(f"{stored}/epoch={last}"), last)

    finish()
    query = (requests.writeStream.foreachBatch(lambda df, epoch: write_epoch(df, arrived, epoch))
             .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    waiting = completed_epochs(spark, arrived)
    if waiting and waiting[-1] not in completed_epochs(spark, batches):
        write_epoch(spark.range(1), batches, waiting[-1])
    finish()
