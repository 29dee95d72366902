"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of `min_run` lines is a fingerprint, so any two identical runs
of that length are guaranteed to share one. Positions with a shared fingerprint are extended in
both directions into every candidate run of that length, and each candidate is joined to its first
occurrence. A longer run is the union of these matches. Later occurrences are never paired with
each other, so even a line found in a third of all documents causes no join explosion.

Winnowing gives no guarantee for shorter runs, and frequent lines cannot be identified from a
single document. Every line is therefore also the fingerprint of the shorter runs that start at it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadloom.errors import require_columns
from loadloom.functions.arrays import let
from loadloom.llm.documents import (
    document_key,
    key_documents,
    slice_array,
    salted_join,
    strip,
    text_or_empty,
)
from loadloom.session import materialize

MIN_WORDS = 20
MIN_DOCUMENTS = 10


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_run: int = 3,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate long or frequent runs of lines across the corpus, keeping the first occurrence.

    A run of one or more lines is long if it has at least `min_run` lines or `min_words` words, and
    frequent if it appears in at least `min_documents` documents. Other duplicates are treated as
    coincidental and kept.

    Occurrences are ordered by document id, then line number, and are detected on the original
    input. Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines neither
    count towards a run nor break it; those inside a removed run are removed with it.

    Returns every row with its `text` deduplicated, plus `n_lines` and `n_removed`, which overwrite
    existing columns of those names. Null text stays null and has no lines. Null ids sort last, and
    texts with the same id are ordered by hash. Rows with the same id and text count as one document
    and get the same result.
    """
    runs = find_repeated_runs(
        docs, min_run=min_run, min_words=min_words, min_documents=min_documents
    )
    line_numbers = flatten(collect_list(sequence("first_line", "last_line")))
    deletions = runs.groupBy("key").agg(array_distinct(line_numbers).alias("deleted"))

    text = col("document.text")
    deleted = col("deleted")
    n_lines = when(text != "", size(_split_lines(text))).otherwise(0)
    deduplicated_text = let(
        _split_lines(text), lambda lines: _join_remaining_lines(lines, deleted)
    )
    document = (
        col("document")
        .withField("text", when(deleted.isNull(), text).otherwise(deduplicated_text))
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_removed", coalesce(array_size(deleted), lit(0)).cast("long"))
    )
    joined = key_documents(docs).join(deletions, "key", "left")
    return joined.select(document.alias("document")).select("document.*")


def find_repeated_runs(
    docs: DataFrame,
    *,
    min_run: int = 3,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Match each duplicate long or frequent run of up to `min_run` lines to its first occurrence.

    Returns the document's `key`, `first_line` and `last_line` (zero-based, inclusive), and the
    `source_id` and `source_line` of the first occurrence.
    """
    require_columns(docs, "doc_id", "text")
    if min(min_run, min_words, min_documents) < 1:
        raise ValueError("min_run, min_words and min_documents must be at least 1")
    fingerprint_array = let(
        _hash_lines(text_or_empty(), min_words),
        lambda lines: _fingerprints(lines, min_run),
    )
    fingerprints = docs.select(document_key(), "text").select(
        "key", inline(fingerprint_array)
    )
    fingerprints = materialize(fingerprints)
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    matched = salted_join(fingerprints, duplicates, "fingerprint", "key", "around")

    candidates = _candidate_runs(col("around"), col("offset"), min_run, min_words)
    runs = materialize(matched.select(inline(candidates)).distinct())
    first_occurrences = (
        runs.groupBy("run", "is_long")
        .agg(
            F.min("place").alias("source"),
            count_distinct("place.key").alias("n_documents"),
        )
        .filter(col("is_long") | (col("n_documents") >= min_documents))
        .select("run", "source")
    )
    duplicate_runs = salted_join(runs, first_occurrences, "run", "place").filter(
        col("place") != col("source")
    )
    return duplicate_runs.select(
        "place.*",
        col("source.key.doc_id").alias("source_id"),
        col("source.first_line").alias("source_line"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(text: Column, max_words: int) -> Column:
    """Return the line number, hash and word count (capped at `max_words`) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        n_words = size(split(line, r"\s+", max_words)).alias("n_words")
        return struct(
            line_number.alias("number"), xxhash64(line).alias("hash"), n_words
        )

    stripped = transform(_split_lines(text), strip)
    blank_hash = xxhash64(lit(""))
    return F.filter(
        transform(stripped, hash_line), lambda line: line["hash"] != blank_hash
    )


def _index_range(stop: Column) -> Column:
    """Return the integers in [0, `stop`), or an empty array if `stop` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1)).otherwise(array())


def _window_starts(lines: Column, width: int) -> Column:
    return _index_range(size(lines) - width + 1)


def _winnow(lines: Column, width: int) -> Column:
    """Return the distinct positions of the leftmost minimum hash in each window."""

    def find_min_position(start: Column) -> Column:
        hashes = slice_array(lines, start, start + width - 1)["hash"]
        return start - 1 + array_position(hashes, array_min(hashes)).cast("int")

    return array_distinct(transform(_window_starts(lines, width), find_min_position))


def _fingerprints(lines: Column, width: int) -> Column:
    """Return each line's hash, its context lines (`around`) and its `offset` within that context.

    For a line selected by winnowing, the context spans every window containing it. For any other
    line, it spans only the shorter runs that start at that line.
    """

    def build_fingerprints(positions: Column, n_before: int, n_after: int) -> Column:
        def attach_context(position: Column) -> Column:
            first = greatest(position - n_before, lit(0))
            return struct(
                lines[position]["hash"].alias("fingerprint"),
                slice_array(
                    lines, first, least(position + n_after, size(lines) - 1)
                ).alias("around"),
                (position - first).alias("offset"),
            )

        return transform(positions, attach_context)

    def fingerprint_all_lines(minima: Column) -> Column:
        non_minima = array_except(_index_range(size(lines)), minima)
        return concat(
            build_fingerprints(minima, width - 1, width - 1),
            build_fingerprints(non_minima, 0, width - 2),
        )

    return let(_winnow(lines, width), fingerprint_all_lines)


def _candidate_runs(
    context: Column, offset: Column, width: int, min_words: int
) -> Column:
    """Return the `width`-line runs containing a fingerprint and the shorter runs starting at it."""

    def build_run(start: Column, length: Column) -> Column:
        run = F.slice(context, start + 1, length)
        first = context[start]["number"]
        last = context[start + length - 1]["number"]
        location = struct("key", first.alias("first_line"), last.alias("last_line"))
        n_words = aggregate(run["n_words"], lit(0), lambda total, count: total + count)
        is_long = (length == width) | (n_words >= min_words)
        return struct(
            run["hash"].alias("run"), is_long.alias("is_long"), location.alias("place")
        )

    full_runs = transform(
        _window_starts(context, width), lambda start: build_run(start, lit(width))
    )
    short_run_ends = _index_range(least(size(context) - offset, lit(width - 1)))
    return concat(
        full_runs, transform(short_run_ends, lambda end: build_run(offset, end + 1))
    )


def _join_remaining_lines(lines: Column, deleted: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), deleted)
    return array_join(
        transform(remaining_indices, lambda index: get(lines, index)), "\n"
    )
