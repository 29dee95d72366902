"""Sums, dot products and recurrences over arrays of doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    flatten,
    get,
    least,
    lit,
    reverse,
    sequence,
    size,
    transform,
)

# Evaluate recurrences in chunks of this many steps to limit the size of the array copied per step.
_CHUNK_SIZE = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row. Inlined into a lambda, it would run once per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(weights: Column, values: Column) -> Column:
    """Return the dot product of `weights` and the first `size(weights)` elements of `values`."""
    return array_sum(transform(weights, lambda weight, i: weight * get(values, i)))


def extend_series(
    history: Column, steps: Column, next_value: Callable[[Column, Column], Column]
) -> Column:
    """Compute the next `steps` values of a series from a recurrence.

    `history` holds the known values, most recent first. `next_value` receives at least that many
    lagged values, and the zero-based step index.
    """

    def apply_step(lags: Column, step: Column) -> Column:
        return array_prepend(lags, next_value(lags, step))

    def process_chunk(chunks: Column, start: Column) -> Column:
        step_indices = sequence(start, least(start + _CHUNK_SIZE, steps) - 1)
        lags = F.slice(chunks[0], 1, size(history))
        return array_prepend(chunks, aggregate(step_indices, lags, apply_step))

    chunks = aggregate(
        sequence(lit(0), steps - 1, lit(_CHUNK_SIZE)), F.array(history), process_chunk
    )
    new_values = transform(
        chunks, lambda chunk: F.slice(chunk, 1, size(chunk) - size(history))
    )
    return reverse(flatten(new_values))


def cumulative_sum(values: Column) -> Column:
    def accumulate(array: Column) -> Column:
        initial = F.array(lit(0.0))
        return extend_series(
            initial, size(array), lambda lags, step: lags[0] + array[step]
        )

    return let(values, accumulate)
