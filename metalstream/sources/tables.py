"""Reading the named input tables of a table folder.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Path for streaming reads of table ``name``.

    Spark's file stream source lists a folder or a glob, not a lone file; a one-character
    class on the last letter makes a glob that matches exactly the table's file (or its
    folder, when the table is a folder of files).
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with the schema of its current contents. Folders that a
    table's writer deals its files into are no columns of the stream."""
    nested = {"recursiveFileLookup": "true"}
    schema = spark.read.options(**nested).parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema).options(**nested)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def read_or_empty(read: Callable[[str], DataFrame], path: str, schema: str | StructType) -> DataFrame:
    """``read(path)``, or no rows if nothing was ever written there."""
    try:
        return read(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)
