"""Stored document files: inventory of the upload folder and document-to-file pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.sources.tables import Tables

PDF_SUFFIX = r"(?i)\.pdf$"


def pdf_inventory(listing: DataFrame) -> DataFrame:
    """PDF files (extension ``pdf`` in any letter case) of a listing with ``path`` and ``length``."""
    return (listing.where(F.col("path").rlike(PDF_SUFFIX))
            .select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                    F.col("length").alias("size")))


def scan_document_files(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The stored PDF files: path, file name (after the last ``/``) and size, empty files included."""
    return pdf_inventory(t.stored_files)


def list_upload_folder(spark: SparkSession, storage_root: str) -> DataFrame:
    """List the files under ``storage_root`` as ``path``, ``length``, ``modified_at``.

    File contents are not read (only the listing columns are selected).
    Paths are made relative to ``storage_root``, the form in which
    documents store them (``uploads/<file>``).  Spark's file sources skip
    zero-length files, so empty uploads are not listed; the stored listing
    table (``stored_files``) remains the inventory of record.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(storage_root)
    prefix = root.getFileSystem(hconf).makeQualified(root).toString().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(storage_root).select("path", "length", "modificationTime"))
    return files.select(
        F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})"))
        .otherwise(F.col("path")).alias("path"),
        "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def resolve_document_files(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every document row with its stored file (exact path match) and a missing-file flag."""
    docs = t.shipment_documents.select("id", "shipment_id", "file_content")
    files = t.stored_files.select(F.col("path").alias("_path"), F.col("length").alias("size"),
                                  "modified_at")
    joined = docs.join(files, docs["file_content"] == files["_path"], "left")
    return joined.select("id", "shipment_id", "file_content",
                         F.col("_path").isNotNull().alias("file_exists"), "size", "modified_at")


scan_document_files_job = as_job(scan_document_files)
resolve_document_files_job = as_job(resolve_document_files)
