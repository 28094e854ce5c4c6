"""Reading the service's Parquet tables from a folder, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanyard.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``).

    The declared schema is passed to the reader, so columns absent from older
    files read as null and the scan prunes to the columns a job selects.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def _status(spark: SparkSession, path: str):
    """The file status of ``path`` in whatever file system it names, or None."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """The same table as a file stream: every Parquet file of the table becomes input once."""
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    found = _status(spark, path)
    if found is not None and found.isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder.rstrip("/"))
