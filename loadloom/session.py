"""Spark session setup and helpers for parallelism, checkpointing, caching and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("loadloom").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per shuffle stage."""
    shuffle_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and default job output.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="loadloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def spread(frame: DataFrame, partition_col: Column | str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, to parallelize expensive parsing."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores, partition_col)
        if frame.rdd.getNumPartitions() < n_cores
        else frame
    )


def run_concurrently[Result](
    spark: SparkSession, *funcs: Callable[[], Result]
) -> list[Result]:
    """Run independent callables in driver threads so their Spark jobs can use idle cores."""
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `func` to a few items using `run_concurrently` and return the results keyed by item."""
    calls = {item: partial(func, item) for item in items}
    return dict(zip(calls, run_concurrently(spark, *calls.values()), strict=True))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and launches no tasks."""
    spark_schema = StructType.fromDDL(schema)
    columns = spark_schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
