"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from loadloom.session import get_parallelism

_WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"[{_WHITESPACE}]+", " ")


def strip(text: Column) -> Column:
    return btrim(text, lit(" \t\n\v\f\r"))


def slice_array(array: Column, first: Column, last: Column) -> Column:
    """Return the elements from `first` to `last` (zero-based, inclusive).

    Avoids `slice`, which copies the whole array inside a lambda and would take quadratic time on
    long documents.
    """
    return transform(sequence(first, last), lambda index: array[index])


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids.

    Keys sort by id (nulls last), then by text hash. Rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("content"),
    ).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside its `key` to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("document"))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per `key` in `keys`, breaking ties on the non-text columns.

    Rows are deduplicated within each task before the shuffle. This uses an inner join because
    Spark would push a semi join, and its shuffle, below that deduplication.
    """
    tiebreaker = to_json(col("document").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = (
        key_documents(docs).withColumn("turn", row_number).filter(col("turn") == 1)
    )
    return deduplicated.join(keys.distinct(), "key").select("document.*")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, *salt_cols: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table that is unique on `on`, salting to mitigate key skew.

    The salt is a hash of `salt_cols`. Each lookup row is replicated only for the salts that occur
    with its join key, so a rare key needs one copy while a hot key is spread across all tasks.
    """
    salt = pmod(xxhash64(*salt_cols), lit(get_parallelism(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    replicated_lookup = salted.select(on, "salt").distinct().join(lookup, on)
    return salted.join(replicated_lookup, [on, "salt"], how).drop("salt")
