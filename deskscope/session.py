"""SparkSession setup, checkpoint directory management, and Spark job utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PARALLELISM_SETTING = "spark.default.parallelism"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("deskscope").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="deskscope-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/deskscope-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` prevents AQE from coalescing partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def one_reducer_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one reducer per core for MLlib shuffles, unless ``spark.default.parallelism`` is set.

    By default the reducer count matches the mapper count, so shuffle block count grows quadratically with input size.
    """
    # RDD shuffles only read the SparkContext's internal conf, and getConf() returns a copy of it.
    conf = spark.sparkContext._jsc.sc().conf()
    if conf.contains(PARALLELISM_SETTING):
        yield
        return
    conf.set(PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        conf.remove(PARALLELISM_SETTING)


def fills_cluster(df: DataFrame) -> bool:
    """Return whether ``df`` has more partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work, unless it already has enough partitions."""
    return (
        df
        if fills_cluster(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a lookup or coefficient table, from literal rows. Missing keys become null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so their stages share cluster resources."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def register_modules_by_value(*modules: ModuleType) -> None:
    """Register modules to be pickled by value so executors don't need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
