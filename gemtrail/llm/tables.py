"""Tables that several later steps of a job read, and Arrow helpers for them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gemtrail.llm.words import slices
from gemtrail.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then read finished files: nothing is computed twice and a lost
    executor costs only its running tasks. The files stay under the shared
    folder, since returned frames read them lazily.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, each: Callable[[pa.RecordBatch], dict[str, object]], schema: str
) -> DataFrame:
    """Apply ``each`` to Arrow batches; it returns the output's columns by name, in schema order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # long texts are handed on a few at a time, which bounds a worker's memory
            parts = slices(batch["text"]) if "text" in batch.schema.names else [(0, batch.num_rows)]
            for start, stop in parts:
                if stop > start:
                    yield pa.RecordBatch.from_pydict(each(batch.slice(start, stop - start)))

    return df.mapInArrow(run, schema)
