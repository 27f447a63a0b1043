"""Writing results: single-file CSV extracts, JSON listings and table snapshots.

Files are written by Spark tasks; the driver only renames the finished part
file, so no data passes through it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hconf), p, jvm


def _single_part(spark: SparkSession, folder: str, suffix: str) -> str:
    fs, p, _ = _fs(spark, folder)
    parts = [s.getPath().toString() for s in fs.listStatus(p)
             if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def _move_into_place(spark: SparkSession, source: str, target: str) -> None:
    fs, src, jvm = _fs(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        raise FileExistsError(target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this module created in the same call."""
    fs, p, _ = _fs(spark, folder)
    fs.delete(p, True)


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def money_text(col: str) -> F.Column:
    """Money as plain text with two decimals and no thousands separator."""
    return F.col(col).cast("decimal(38,2)").cast("string")


def write_csv(df: DataFrame, out_dir: str, file_name: str,
              headers: dict[str, str] | None = None, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header row; returns the written path.

    ``headers`` renames columns for the file (the DataFrame keeps its own
    names).  With ``single_file`` the ordered rows go to one file named
    ``<file_name>.csv`` (a header-only file when empty); otherwise a folder
    of ordered part files is written, for extracts too large for one writer.
    """
    spark = df.sparkSession
    out = df
    if headers:
        out = out.select([F.col(c).alias(headers.get(c, c)) for c in df.columns])
    target = f"{out_dir.rstrip('/')}/{file_name}"
    if not single_file:
        out.write.options(**CSV_OPTIONS).mode("errorifexists").csv(target)
        return target
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    out.coalesce(1).write.options(**CSV_OPTIONS).mode("errorifexists").csv(staging)
    part = _single_part(spark, staging, ".csv")
    _move_into_place(spark, part, target + ".csv")
    _remove_own_folder(spark, staging)
    return target + ".csv"


def to_json_column(df: DataFrame, name: str = "json") -> DataFrame:
    """Each row serialised as one JSON object, NULL fields kept."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(name))


def write_json(df: DataFrame, out_dir: str, name: str) -> str:
    """Write rows as JSON lines, keeping NULL fields; returns the folder written."""
    target = f"{out_dir.rstrip('/')}/{name}"
    (df.write.option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .mode("errorifexists").json(target))
    return target


def write_table(df: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Persist a table to a new folder (never over one that may be read)."""
    df.write.mode("errorifexists").format(fmt).save(location)
    return location


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                     partitions: int | None = None) -> None:
    """Write ``df`` to a JDBC table, each task holding its own connection.

    ``partitions`` caps the number of concurrent writers (connections).
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url, table, mode=mode, properties=properties)


def write_report(results: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each named result set of a report as JSON lines under ``out_dir``."""
    return {name: write_json(df, out_dir, name) for name, df in results.items()}
