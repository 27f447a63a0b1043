"""Streaming shipment intake: each create request's outcome reported once, across restarts.

The request log is read as a stream of Parquet files.  What arrived up to the
end of the log, without requests applied before, is validated with the batch
rules.  The new shipments, items and documents are published as layers of the
tables, rejected requests are quarantined and each request's outcome goes to
the ledger.  Read to the end, the ledger equals the batch intake's report, in
whatever order the files of the log arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.plans.shipment_changes import ingest_shipment_changes
from freightlens.session import checkpoint_root, new_run_dir
from freightlens.sources.schemas import CHANGE_REQUESTS
from freightlens.sources.snapshots import current_tables, publish
from freightlens.streaming.ledger import apply_in_order, read_all, write_epoch

OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("request_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("shipment_id", T.LongType()),
    T.StructField("item_count", T.IntegerType()), T.StructField("document_count", T.IntegerType())])


def request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The request log as a stream with its declared schema.

    ``source`` is a folder that receives log files, or a single log file
    (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(CHANGE_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def _intake_epoch(spark: SparkSession, root: str, state: str, batch: DataFrame, epoch: int) -> None:
    """Publish the batch's shipments once, also if an earlier attempt stopped after publishing them."""
    t, manifest = current_tables(spark, root, warehouse(state))
    label = f"intake-{epoch}"
    if manifest.get("label") != label:
        result = ingest_shipment_changes(t.replace(change_requests=batch))
        manifest = publish(result, warehouse(state), label, manifest["tables"])
    write_epoch(spark.read.parquet(manifest["report"]), f"{state}/ledger", epoch)


def warehouse(state: str) -> str:
    """Where a stream with this state folder publishes its tables."""
    return f"{state}/warehouse"


def run_shipment_intake(spark: SparkSession, root: str, state: str, source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Process every available create request, then return the outcome ledger.

    ``state`` holds the stream checkpoint, the ledger and the published tables
    (read them with ``current_tables(spark, root, warehouse(state))``); running
    again with the same ``state`` resumes where the previous run stopped.
    """
    src = source or f"{root.rstrip('/')}/change_requests.parquet"
    checkpoint_root(spark)
    stream = (request_stream(spark, src, max_files)
              .where((F.col("entity") == "shipment") & (F.col("action") == "create")))
    apply_in_order(spark, stream, state, f"{state}/ledger",
                   lambda df, epoch: _intake_epoch(spark, root, state, df, epoch))
    return read_all(spark, f"{state}/ledger", OUTCOME)


def stream_shipment_intake_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the intake stream over the stored log; one outcome row per ``seq``."""
    st = state or new_run_dir(spark, "intake", checkpoint_root(spark))
    return run_shipment_intake(spark, root, st)
