"""Reshaping: horizon columns to rows, horizon alignment, wide export and series labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.operators.autoreg import densify

HORIZON_COLUMNS = ["m1", "m2", "m3", "m4", "m5", "m6"]


def series_key(cols: Sequence[str], sep: str = "_") -> Column:
    """One text label from several key columns (for display and wide exports only)."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def split_series_key(col: str, names: Sequence[str], sep: str = "_") -> list[Column]:
    """Inverse of ``series_key`` for keys that do not contain ``sep``."""
    parts = F.split(F.col(col), sep)
    return [parts[i].alias(n) for i, n in enumerate(names)]


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str] = HORIZON_COLUMNS,
            step: str = "step", value: str = "value") -> DataFrame:
    """One row per input row and non-null cell of ``cols``; ``step`` = 1-based column number.
    Repeated rows each give their own rows."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias(step), F.col(c).cast("double").alias(value))
                      for i, c in enumerate(cols)])
    return df.select(*ids, F.inline(cells)).where(F.col(value).isNotNull())


def _grid(table: pa.Table, keys: Sequence[str], points: str, start: dt.date, n_days: int) -> pa.Table:
    table = table.sort_by([(k, "ascending") for k in keys]).combine_chunks()
    series = pa.StructArray.from_arrays([table[k].combine_chunks() for k in keys], names=list(keys))
    values = densify(table[points].combine_chunks(), n_days)
    ends = pa.array(np.arange(n_days + 1, dtype=np.int32) * len(table))
    return pa.table({
        "ds": pa.array([start + dt.timedelta(days=d) for d in range(n_days)], pa.date32()), "block": pa.array([table["block"][0].as_py()] * n_days, pa.int32()),
        "series": pa.ListArray.from_arrays(ends, pa.concat_arrays([series] * n_days)), "values": pa.ListArray.from_arrays(ends, pa.array(values.T.ravel()))})


def to_wide(series: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date, blocks: int = 1, points: str = "points") -> DataFrame:
    """A grid of the days in ``[start, end)`` by series, cut into ``blocks`` blocks of series: one row per day and block.

    ``series`` has one row per series with its ``points`` on that calendar (see ``series_arrays``); only these
    rows are shuffled, and each block is turned over in one task. In the grid, ``series`` holds the keys of the
    block's series in ascending order and ``values`` their values in the same order, 0 where a
    day has none. A series is always in the same block, by a hash of its keys.
    """
    types = ", ".join(f"{k}: {series.schema[k].dataType.simpleString()}" for k in keys)
    block = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(blocks)).cast("int")
    turn = partial(_grid, keys=list(keys), points=points, start=start, n_days=(end - start).days)
    return series.select(block.alias("block"), *keys, points).groupBy("block").applyInArrow(
        lambda table: turn(table), f"ds date, block int, series array<struct<{types}>>, values array<double>")


def align_horizons(actual: DataFrame, forecast: DataFrame, keys: Sequence[str],
                   cols: Sequence[str] = HORIZON_COLUMNS, offset: int = 1, month: str = "month",
                   carry: Sequence[str] = ()) -> DataFrame:
    """Pairs forecast step h with actual step h + ``offset`` per joined pair of rows.

    Left join of actuals to forecasts on ``keys`` as stored: each actual row pairs with
    every forecast row of its key, an actual row without one is kept once with a NULL
    forecast and ``matched`` false. One row per pair and month k = 1 + offset ..: keys,
    month, actual, forecast, matched, and the columns ``carry`` of the actual row.
    """
    f = forecast.select(*keys, *[F.col(c).alias(f"_f{i}") for i, c in enumerate(cols)], F.lit(True).alias("_hit"))
    a = actual.select(*keys, *carry, *[F.col(c).alias(f"_a{i}") for i, c in enumerate(cols)])
    joined = a.join(f, on=list(keys), how="left")
    steps = F.array(*[
        F.struct(F.lit(k + 1).alias(month), F.col(f"_a{k}").cast("double").alias("actual"),
                 F.col(f"_f{k - offset}").cast("double").alias("forecast"))
        for k in range(offset, len(cols))
    ])
    return joined.select(*keys, *carry, F.coalesce("_hit", F.lit(False)).alias("matched"), F.inline(steps)).select(
        *keys, month, "actual", "forecast", "matched", *carry)
