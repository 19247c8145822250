"""Files that executors, the driver and later stages share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from riskframe.session import scratch_path


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder that no other run uses."""
    return scratch_path(spark, name, uuid.uuid4().hex)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and continue from the written table.

    A lost executor then costs a reread, not the work upstream, and later readers still get
    column pruning.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it, for tasks that read or write whole files.

    Works for local or mounted folders and for the stores that pyarrow knows (hdfs, s3, gs).
    """
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "", 1))
