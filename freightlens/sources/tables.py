"""Loading the domain tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.schemas import SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def read_table(spark: SparkSession, table: str, location: str,
               fmt: str = "parquet") -> DataFrame:
    """Load one domain table from ``location`` with its declared schema.

    Parquet and ORC are read column-pruned with filter pushdown; CSV expects
    a header row; JSON expects one object per line.
    """
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(location)
    if fmt == "orc":
        return reader.orc(location)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(location)
    if fmt == "json":
        return reader.json(location)
    raise ValueError(f"unsupported table format: {fmt}")


def read_jdbc_table(spark: SparkSession, table: str, url: str, properties: dict,
                    lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """Load a table from a JDBC source, split into ranges of ``id``."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id,
                         upperBound=upper_id, numPartitions=partitions,
                         properties=properties)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


class Tables:
    """A bundle of the domain tables found under one folder.

    ``root/<table>.<ext>`` is read lazily on first use and kept for the life
    of the bundle.  Frames can be supplied directly, which is how callers run
    the jobs over tables they built themselves.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 fmt: str = "parquet", **frames: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames)

    def path(self, table: str) -> str:
        if self.root is None:
            raise KeyError(f"table {table} was not supplied and no root folder is set")
        return f"{self.root}/{table}.{_EXTENSIONS[self.fmt]}"

    def get(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, table, self.path(table), self.fmt)
        return self._frames[table]

    def base(self, table: str) -> DataFrame:
        """The table with exactly its declared columns (partition columns dropped)."""
        from freightlens.sources.schemas import columns
        return self.get(table).select(*columns(table))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle sharing this one's frames except those given."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, **merged)

    shipments = property(lambda self: self.get("shipments"))
    shipment_items = property(lambda self: self.get("shipment_items"))
    shipment_documents = property(lambda self: self.get("shipment_documents"))
    stored_files = property(lambda self: self.get("stored_files"))
    invoices = property(lambda self: self.get("invoices"))
    invoice_items = property(lambda self: self.get("invoice_items"))
    clients = property(lambda self: self.get("client_accounts"))
    subclients = property(lambda self: self.get("subclients"))
    users = property(lambda self: self.get("app_users"))
    item_descriptions = property(lambda self: self.get("item_descriptions"))
    change_requests = property(lambda self: self.get("change_requests"))
