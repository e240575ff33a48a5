"""Tables kept as versions, so that a write never touches what others read.

Every write goes to a new folder ``version=<name>`` of the table. Spark adds the
``_SUCCESS`` file as its last step, in one go, and only versions with that file
count: readers see the new one from then on. A failed write leaves a folder that
nobody reads, and earlier versions stay as they are until someone deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="
# Headered CSV that keeps text as it is; null and empty text are both an empty field.
CSV_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in ``path``, in order; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a table, the latest last."""
    found = [f"{path}/{name}" for name in folders(spark, path) if name.startswith(PREFIX)]
    return [folder for folder in found if "_SUCCESS" in folders(spark, folder)]


def new_version(path: str) -> str:
    """Folder for the next version; names follow the time of writing."""
    return f"{path}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, name: str | None = None) -> str:
    """Write ``df`` as a new version and return its folder.

    A version with a ``name`` is written once: if it is complete it stays.
    """
    folder = f"{path}/{PREFIX}{name}" if name else new_version(path)
    if name and folder in versions(df.sparkSession, path):
        return folder
    # What a failed write of the same name has left is replaced; nobody reads it.
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).save(folder)
    return folder
