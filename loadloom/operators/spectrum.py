"""Compute the largest magnitudes in the Fourier spectrum of each series."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    sqrt,
    struct,
)

from loadloom.operators.hot_keys import HotKeySplit, get_hot_key_threshold
from loadloom.operators.ordering import OrderedRows
from loadloom.operators.series import compute_mean_per_timestamp
from loadloom.session import materialize, get_parallelism

N_PEAKS = 5
# The distributed FFT needs three shuffles, so it is only worthwhile far above the hot key threshold.
_IN_TASK_THRESHOLD_FACTOR = 10


def compute_top_magnitudes(
    key_split: HotKeySplit, time_col: str, value_col: str, n_peaks: int = N_PEAKS
) -> DataFrame:
    """Return the largest unscaled FFT `magnitudes` of each key's mean-centred series, descending.

    The series is the mean value per timestamp, ignoring gaps. The result is zero-padded if there are
    fewer than `n_peaks` bins. Averaging usually removes the skew of a hot key. If it does not, e.g.
    when an account has many meters with unaligned clocks, the transform is distributed.
    """
    key = key_split.key
    peaks_df = _compute_spectrum_in_task(
        key_split.ordinary, key, time_col, value_col, n_peaks
    )
    if key_split.hot is not None:
        series = materialize(
            compute_mean_per_timestamp(key_split.hot, key, time_col, value_col)
        )
        series_split = HotKeySplit.of(
            series,
            key,
            limit=_IN_TASK_THRESHOLD_FACTOR
            * get_hot_key_threshold(series.sparkSession),
        )
        peaks_df = peaks_df.unionByName(
            _compute_spectrum_in_task(
                series_split.ordinary, key, "at", "value", n_peaks
            )
        )
        if series_split.hot is not None:
            peaks_df = peaks_df.unionByName(
                _compute_spectrum_distributed(series_split.hot, key, n_peaks)
            )
    padded = concat("magnitudes", array_repeat(lit(0.0), n_peaks))
    return peaks_df.select(key, F.slice(padded, 1, n_peaks).alias("magnitudes"))


def _compute_spectrum_in_task(
    df: DataFrame, key: str, time_col: str, value_col: str, n_peaks: int
) -> DataFrame:
    def compute_peaks(points: pa.StructArray) -> np.ndarray:
        times, values = (field.to_numpy() for field in points.flatten())
        _, time_indices, counts = np.unique(
            times, return_inverse=True, return_counts=True
        )
        series = np.bincount(time_indices, values) / counts
        return np.sort(abs(np.fft.rfft(series - series.mean())))[::-1][:n_peaks]

    @arrow_udf("array<double>")
    def compute_peaks_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_peaks(points.values) for points in batch], pa.list_(pa.float64())
        )

    collected_df = df.groupBy(key).agg(
        collect_list(struct(time_col, value_col)).alias("points")
    )
    return collected_df.select(key, compute_peaks_udf("points").alias("magnitudes"))


def _compute_spectrum_distributed(
    series: DataFrame, key: str, n_peaks: int
) -> DataFrame:
    """Compute the top magnitudes with each task holding only O(sqrt(n)) points of a series.

    A DFT of any length can be expressed as a convolution with a chirp (Bluestein, 1970). The
    convolution is laid out as a square matrix and computed with FFTs over its columns, its rows,
    and its columns again (Bailey, 1990), with a shuffle before each pass.
    """
    numbered_df = (
        OrderedRows.of(series, [key], ["at"])
        .position("seq", size="n")
        .running_sum(col("value"), "sum_so_far", total="sum")
        .rows.withColumn("side", ceil(sqrt(2 * col("n"))))
    )
    index = col("seq") - 1
    cells = numbered_df.select(
        key,
        "n",
        "side",
        floor(index / col("side")).alias("row"),
        (index % col("side")).alias("column"),
        (col("value") - col("sum") / col("n")).alias("value"),
    )
    base_schema = cells.select(key, "n", "side", "row", "column").schema.toDDL()

    def apply_along_axis(
        df: DataFrame, axis_col: str, func: Callable, *output_cols: str
    ) -> DataFrame:
        schema = ", ".join([base_schema, *(f"{name} double" for name in output_cols)])
        grouped = df.repartition(
            get_parallelism(df.sparkSession), key, axis_col
        ).groupBy(key, axis_col)
        return grouped.applyInPandas(func, schema)

    def compute_column_peaks(cells: pd.DataFrame) -> pd.DataFrame:
        return _invert_column(cells).nlargest(n_peaks, "magnitude")

    cells = apply_along_axis(
        cells, "column", _transform_column, "re", "im", "chirp_re", "chirp_im"
    )
    cells = apply_along_axis(cells, "row", _convolve_row, "re", "im")
    cells = apply_along_axis(cells, "column", compute_column_peaks, "magnitude")
    top_magnitudes = F.slice(
        sort_array(collect_list("magnitude"), asc=False), 1, n_peaks
    )
    return cells.groupBy(key).agg(top_magnitudes.alias("magnitudes"))


def _chirp(indices: np.ndarray, n: int) -> np.ndarray:
    # Use Python integers to keep the squares exact where int64 would overflow.
    squares_mod_2n = (indices.astype(object) ** 2 % (2 * n)).astype(float)
    return np.exp(1j * math.pi * squares_mod_2n / n)


def _twiddle_factors(index: int, side: int) -> np.ndarray:
    return np.exp(-1j * math.tau * index * np.arange(side) / side**2)


def _transform_column(cells: pd.DataFrame) -> pd.DataFrame:
    n, side, column = (int(cells[name].iat[0]) for name in ("n", "side", "column"))
    row_indices = np.arange(side)
    flat_indices = row_indices * side + column
    values = np.zeros(side)
    values[cells["row"]] = cells["value"]
    twiddles = _twiddle_factors(column, side)
    signal = np.fft.fft(values * _chirp(flat_indices, n).conj()) * twiddles
    chirp = (
        np.fft.fft(_chirp(np.minimum(flat_indices, side**2 - flat_indices), n))
        * twiddles
    )
    return (
        cells.iloc[np.zeros(side, int)]
        .drop(columns="value")
        .assign(
            row=row_indices,
            re=signal.real,
            im=signal.imag,
            chirp_re=chirp.real,
            chirp_im=chirp.imag,
        )
    )


def _convolve_row(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("column")
    signal = np.fft.fft(cells["re"] + 1j * cells["im"])
    chirp = np.fft.fft(cells["chirp_re"] + 1j * cells["chirp_im"])
    product = (
        np.fft.ifft(signal * chirp)
        * _twiddle_factors(cells["row"].iat[0], len(cells)).conj()
    )
    return cells.drop(columns=["chirp_re", "chirp_im"]).assign(
        re=product.real, im=product.imag
    )


def _invert_column(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("row")
    magnitudes = abs(np.fft.ifft(cells["re"] + 1j * cells["im"]))
    is_rfft_bin = cells["row"] * cells["side"] + cells["column"] <= cells["n"] // 2
    return cells.drop(columns=["re", "im"]).assign(magnitude=magnitudes)[is_rfft_bin]
