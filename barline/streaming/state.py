"""Keeps the fixed costs of a stateful stream's micro-batches low."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barline.session import write_table

PARTITIONS = "spark.sql.shuffle.partitions"
STORES_PER_CORE = 3


@contextmanager
def bounded_state_stores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside have at most ``STORES_PER_CORE`` state stores for each core.

    Every micro-batch opens and commits all stores of a stream, however few rows it has. A stream
    that resumes from a checkpoint keeps the number that it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), STORES_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def stored_batch(spark: SparkSession, batch: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """A micro-batch's rows written below ``folder`` and read back by ``spark``, and where they are.

    Stateful streams run without adaptive execution. What ``spark`` derives from the stored rows has
    it, so that small shuffles have few tasks.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    return spark.read.schema(write_table(batch, path).schema).parquet(path), path
