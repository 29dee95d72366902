"""Readers and writers for CSV files with headers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    convert_timezone,
    current_timezone,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadloom.errors import require_columns

# By default Spark ignores headers, escapes with a backslash, trims values and drops microseconds.
_DIALECT = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Files are not splittable in multiLine mode, so each one is read by a single task.
MAX_FILE_ROWS = 500_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    frame: DataFrame, folder: str, *, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write a folder of `.csv` or `.csv.gz` files with at most `MAX_FILE_ROWS` rows each."""
    writer = frame.write.options(**_DIALECT, timestampNTZFormat=_TIME_FORMAT)
    if gzip:
        writer = writer.options(**_FAST_GZIP)
    writer.option("maxRecordsPerFile", MAX_FILE_ROWS).csv(folder, mode=mode)


def read_csv_as_text(
    spark: SparkSession, paths: str | Sequence[str], **options
) -> DataFrame:
    """Read CSV files with a common header as string columns, passing `options` to Spark's reader.

    A file with a mismatched header fails the job instead of being read into the wrong columns.
    """
    return spark.read.options(**{**_DIALECT, **options}).csv(paths)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str, **options
) -> DataFrame:
    """Read the columns in `schema`, matched by name, from CSV files with a common header.

    A missing column, or a value that does not parse as its declared type, fails the job.
    """
    expected = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = read_csv_as_text(spark, paths, **options)
    require_columns(raw_df, *expected.names)
    file_schema = StructType(
        [
            expected[field.name] if field.name in expected.names else field
            for field in raw_df.schema
        ]
    )
    reader = spark.read.options(**{**_DIALECT, "mode": "FAILFAST", **options})
    return reader.schema(file_schema).csv(paths).select(*expected.names)


def read_feature_csv(
    spark: SparkSession, paths: str | Sequence[str], *text_columns: str
) -> DataFrame:
    """Read a feature table with schema inference. The given id and label columns stay strings."""
    inferred_df = read_csv_as_text(spark, paths, inferSchema=True, multiLine=True)
    require_columns(inferred_df, *text_columns)
    string_casts = {name: col(name).cast("string") for name in text_columns}
    return read_csv(
        spark, paths, inferred_df.withColumns(string_casts).schema, multiLine=True
    )


def read_export(
    spark: SparkSession, paths: str | Sequence[str], **options
) -> DataFrame:
    """Read export files as string columns, with a `line_id` sort key.

    If the files have no `line_id` column, it is built from the file name and row position.
    """
    lines_df = read_csv_as_text(spark, paths, **options)
    if "line_id" in lines_df.columns:
        return lines_df.withColumn("line_id", col("line_id").try_cast("bigint"))
    row_position = struct(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    return lines_df.withColumn("line_id", row_position)


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metadata columns of `read_upload_folder` without opening any file."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.select(*_upload_columns())


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, in the `upload_files` schema plus `n_bytes`. Headers may differ."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(*_upload_columns(), col("value").alias("csv_text"))


def read_upload_pieces(
    spark: SparkSession, folder: str, *, above_bytes: int = 0, piece_lines: int = 20_000
) -> DataFrame:
    """Read files larger than `above_bytes` in chunks of whole lines.

    Returns `file_id`, `piece` (the chunk's sort key) and `csv_text`. Multiple tasks can read one
    file in parallel. A trailing newline is added if the file lacks one.
    """
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        *_upload_columns(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk = struct("block", (col("line") - col("line") % piece_lines).alias("line"))
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    groups = lines_df.filter(col("n_bytes") > above_bytes).groupBy(
        "file_id", chunk.alias("piece")
    )
    return groups.agg(array_join(sorted_lines["text"], "").alias("csv_text"))


def _upload_columns() -> list[Column]:
    modified_at = col("_metadata.file_modification_time")
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        convert_timezone(current_timezone(), lit("UTC"), modified_at).alias(
            "uploaded_at"
        ),
        col("_metadata.file_size").alias("n_bytes"),
    ]
