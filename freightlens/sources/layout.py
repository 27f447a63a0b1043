"""Month-partitioned layout of the fact tables, for partition pruning.

Writing shipments partitioned by the month of ``created_at`` (and invoices
by the month of ``issue_date``) adds a ``<column>_month`` partition column
(``yyyy-MM``).  The period filters notice that column and add a predicate
on it, so a one-year report lists and reads only that year's folders
instead of relying on row-group statistics alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fact tables and the column whose month partitions them.
PARTITIONED_BY = {"shipments": "created_at", "invoices": "issue_date"}


def month_column(col: str) -> str:
    return f"{col}_month"


def with_month(df: DataFrame, col: str) -> DataFrame:
    """``df`` with the month column of ``col``."""
    return df.withColumn(month_column(col), F.date_format(F.col(col), "yyyy-MM"))


def write_by_month(df: DataFrame, location: str, col: str, mode: str = "errorifexists") -> str:
    """Write ``df`` partitioned by the month of ``col`` (a new folder by default)."""
    with_month(df, col).write.mode(mode).partitionBy(month_column(col)).parquet(location)
    return location
