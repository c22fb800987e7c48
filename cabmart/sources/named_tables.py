"""Tables that the session's catalog knows by name, each at a fixed place under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabmart.sources.tables import COMPRESSION, arranged


class NamedTables:
    """The tables ``<database>.<name>``, stored as Parquet in ``<root>/<name>``.

    Replacing a table rewrites its folder, so there is never a second copy. Readers
    of the previous content must have finished. Should a rewrite break off, the table
    is incomplete until the next one; whatever it was derived from is untouched.
    A catalog that forgets its tables with the session learns them again by :meth:`attach`.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def full_name(self, name: str) -> str:
        """The name by which SQL finds the table."""
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """The current content of a table."""
        return self.spark.table(self.full_name(name))

    def replace(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None, in_ranges: bool = False
    ) -> DataFrame:
        """Make ``df`` the table's whole content, in ``sort_by`` order; returns the stored table with ``df``'s column order.

        ``in_ranges`` says that each task of ``df`` holds a range of this order already.
        """
        writer = arranged(df, partition_by, sort_by, in_ranges).write.mode("overwrite").format("parquet")
        writer = writer.options(path=f"{self.root}/{name}", compression=COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.full_name(name))
        return self.read(name).select(*df.columns)

    def attach(self, name: str, schema: T.StructType, partition_by: list[str] | None = None, path: str | None = None) -> None:
        """Tell the catalog of a stored table; does nothing where it knows the name already."""
        if self.spark.catalog.tableExists(self.full_name(name)):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({columns}) USING parquet {parts} LOCATION '{path or f'{self.root}/{name}'}'")
        self.find_partitions(name, partition_by)

    def find_partitions(self, name: str, partition_by: list[str] | None) -> None:
        """Let the catalog, which keeps a list of partitions, find those written to the folder since."""
        if partition_by:
            self.spark.catalog.recoverPartitions(self.full_name(name))
