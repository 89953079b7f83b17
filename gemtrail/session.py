"""Session helpers shared by every job."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates and times in this package are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``); jobs never fall back to a machine-local
    temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # the context appends a random sub-folder; its parent is the shared root
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/gemtrail/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps start from finished files."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Hold a session setting at ``value`` while the block runs, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def exact_names(spark: SparkSession):
    """Tell columns apart that differ only in upper and lower case, while the block runs."""
    return setting(spark, "spark.sql.caseSensitive", "true")


@contextmanager
def constraint_inference_off(spark: SparkSession):
    """Turn off Catalyst's constraint propagation while the block runs, then restore it.

    Plans that filter on the result of a wide projection of many aliased
    expressions (the event-line validation) make the inferred constraint
    sets grow combinatorially, and optimisation alone can exhaust the heap.
    Such results are materialised inside this block (an eager checkpoint),
    so later plans only see the checkpoint and the caller's setting is kept.
    """
    with setting(spark, "spark.sql.constraintPropagation.enabled", "false"):
        yield


def last_key_wins(spark: SparkSession) -> None:
    """Parse JSON objects that repeat a key, keeping the key's last value (as most JSON readers do)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over every core before CPU-heavy or row-multiplying work.

    When the input arrives in fewer partitions than the cluster has cores
    (a few large, unsplittable files), rows are redistributed — by ``keys``
    when given, else round-robin; otherwise they stay where the scan put them.
    """
    # a shuffled input is already distributed, and asking an adaptive plan with
    # shuffles for its partition count would run those shuffles early
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def in_tasks_of(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal rows that cost much work each: about ``rows`` to a task, or fewer where that leaves a core idle.

    Unlike with ``spread``, a task's work stays the same however many rows there are.  The rows are counted first.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows)), *keys)
