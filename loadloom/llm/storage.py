"""Table storage for corpus operators, in the directory shared by all executors."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loadloom.session import get_parallelism, get_shared_dir
from loadloom.sources import filesystem


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate tables that is deleted when the application exits."""
    return filesystem.create_temporary_folder(spark, get_shared_dir(spark))


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is not empty, since existing files would be read as part of the new table."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, for use in iterative joins.

    A checkpoint retains its plan's size estimate, and a join's estimate is the product of its
    inputs' estimates. In a loop, the estimate's digit count grows exponentially until query
    planning hangs.
    """
    spark = df.sparkSession
    path = filesystem.join_path(create_scratch_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_buckets(spark: SparkSession) -> int:
    return min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def register_bucketed_table(
    spark: SparkSession, folder: str, schema: str, bucket_column: str, n_buckets: int
) -> str:
    """Register a folder as a Parquet table bucketed and sorted by a column, and return its name.

    Spark needs the catalog's bucketing metadata to avoid a shuffle when joining on this column.
    """
    table_name = f"loadloom_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet OPTIONS (compression 'zstd')"
        f" CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    return table_name
