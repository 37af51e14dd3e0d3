"""Warehouse tables: append-only price tables and quarantine, on files or over JDBC.

Both backends expose the same two calls, ``append(table, df)`` and ``read(table)``, so a
job can be pointed at Parquet folders (the default, and what tests use) or at a JDBC
database. Over JDBC, reads are split into ``num_partitions`` range queries on a numeric
or date column, and writes are batched per task; credentials travel as options, never in
the URL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from metalstream.sources.tables import table_path


@dataclass
class ParquetWarehouse:
    """Tables as Parquet folders ``<root>/<table>.parquet``; appends add files, never rewrite.
    Every job can read ``root`` as its table folder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


@dataclass
class JdbcWarehouse:
    """Tables in a JDBC database.

    ``partition_column`` with ``lower``/``upper`` bounds and ``num_partitions`` makes
    ``read`` issue that many range queries in parallel (bounds only split the range; they
    do not filter rows).
    """

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000

    def append(self, table: str, df: DataFrame) -> None:
        props = dict(self.properties, batchsize=str(self.batch_size))
        df.write.mode("append").jdbc(self.url, table, properties=props)

    def read_options(self, table: str, partition_column: str | None = None, lower: object = None, upper: object = None,
                     num_partitions: int = 8) -> dict[str, str]:
        """Options of Spark's JDBC source; with bounds, the read is split on ``partition_column``."""
        options = {"url": self.url, "dbtable": table, **self.properties}
        if partition_column and lower is not None and upper is not None:
            options |= {"partitionColumn": partition_column, "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": str(num_partitions)}
        return options

    def read(self, table: str, partition_column: str | None = None, lower: object = None, upper: object = None,
             num_partitions: int = 8) -> DataFrame:
        """The table, in ``num_partitions`` range queries if a ``partition_column`` is given; its
        bounds default to those of the table. An empty table is read in one."""
        if partition_column and (lower is None or upper is None):
            lower, upper = self.bounds(table, partition_column)
        return self.spark.read.format("jdbc").options(**self.read_options(table, partition_column, lower, upper, num_partitions)).load()

    def bounds(self, table: str, column: str) -> tuple:
        """Smallest and largest value of ``column``, computed by the database."""
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
        row = self.spark.read.format("jdbc").options(**self.read_options(query)).load().first()
        return row["lo"], row["hi"]
