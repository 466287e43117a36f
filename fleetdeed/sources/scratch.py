"""Materialize intermediate tables on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetdeed.sources.files import TemporaryFolder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default size estimate for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1
# AQE settings for small tasks: the target shuffle partition size and the skew join threshold.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder under `spark.checkpoint.dir`.

    A checkpoint directory is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetdeed-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/fleetdeed-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back.

    Like a checkpoint, this truncates lineage. It also enables column pruning and gives the join
    planner accurate size statistics. Dictionary encoding is disabled because it costs more time
    than it saves on a table that is read only a few times.
    """
    spark = rows.sparkSession
    path = f"{_temporary_folder.get() or shared_folder(spark)}/table-{uuid4().hex}"
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def stored_bytes(rows: DataFrame) -> int:
    """Estimate a table's on-disk size in bytes without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total bytes of a DataFrame's input files without triggering a Spark job.

    Unlike `stored_bytes`, this remains a reasonable size estimate after equi-joins.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this context on exit.

    Use for work that writes its results before returning, such as a streaming micro-batch.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query instead of waiting for garbage collection.

    When a series of large steps each write their result, this limits disk usage to one step's.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partition sizes so wide rows of short strings can be sorted in memory.

    Spark sizes partitions by compressed bytes, and these rows expand up to 12x in memory, so
    default-sized partitions would spill. Session settings that are already lower are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_conf = {key: spark.conf.get(key) for key in _SMALL_PARTITION_CONF}
    saved_conf = {
        key: size
        for key, size in current_conf.items()
        if parse_bytes(size) > _SMALL_PARTITION_CONF[key]
    }
    for key in saved_conf:
        spark.conf.set(key, _SMALL_PARTITION_CONF[key])
    try:
        yield
    finally:
        for key, size in saved_conf.items():
            spark.conf.set(key, size)
