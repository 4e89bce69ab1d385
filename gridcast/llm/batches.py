"""Settings for Python workers that read whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from gridcast.config import ship_library

#: Bytes of rows that a worker gets at a time; a batch of long texts would else not fit its memory.
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on executors, and their batches small enough for long texts."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def blocks(texts: Iterable, size: int) -> Iterator[list]:
    """Texts in lists of about ``size`` characters or bytes; a longer text makes a list of its own size."""
    block, length = [], 0
    for text in texts:
        if block and length + len(text) > size:
            yield block
            block, length = [], 0
        block.append(text)
        length += len(text)
    if block:
        yield block
