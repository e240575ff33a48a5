"""Helpers shared by the corpus operators: reading, Arrow mapping, saved tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listenlab.session import checkpoint_dir

# Characters handled at once inside a task; longer texts are cut into slices
# or handled alone, so memory follows this number and the longest text.
GROUP_CHARS = 1_000_000

# One word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Makes Spark delete a query's shuffle files when it ends; else they stay until the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def text_groups(texts: list[str], limit: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding at most ``limit`` characters (or one text)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``fn`` over Arrow batches; it yields column dicts that match ``schema``."""
    def run(batches):
        for batch in batches:
            for columns in fn(batch):
                yield pa.RecordBatch.from_pydict(columns)
    return df.mapInArrow(run, schema)


def bucket(column: str, modulus: int) -> Column:
    """Stable split of ids: crc32 of the id as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def new_folder(spark: SparkSession) -> str:
    """Path of a folder yet to be made, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage: a later executor loss re-reads files instead of
    recomputing, and every reader sees the same rows. The shuffle files behind
    the table are of no more use and go at once.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
