"""Multivariate daily panels: positional split, scaling, sliding samples and a 30-day forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.operators.multivariate import next_vector_models, ordered_series
from sparecast.operators.scaling import minmax_scale
from sparecast.operators.windows import sequence_windows, split_by_fraction

PANEL = ["panel_id"]
MEASURES = ["n_orders", "n_lines", "qty", "returned_qty", "backorder_qty"]


def panel_days(panel: DataFrame) -> DataFrame:
    """One row per panel and day: exact repeated rows counted once."""
    return panel.select("panel_id", "ds", *MEASURES).distinct()


def fraction_split(panel: DataFrame, train: float = 0.8) -> DataFrame:
    """First floor(0.8 n) days of each panel train, the rest test, by row order."""
    out = split_by_fraction(panel_days(panel), PANEL, "ds", train)
    return out.select("panel_id", "ds", F.col("position").cast("int"), "split")


def scaled_panel(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measures scaled to [0, 1] per panel over all its days, and the statistics."""
    return minmax_scale(panel_days(panel), MEASURES, PANEL)


def minmax_scaled_panel(panel: DataFrame) -> DataFrame:
    scaled, _ = scaled_panel(panel)
    return scaled.select("panel_id", "ds", *MEASURES)


def sequence_samples(panel: DataFrame, length: int = 10, train: float = 0.8) -> DataFrame:
    """Ten consecutive scaled vectors and the next one, per panel and split."""
    scaled, _ = scaled_panel(panel)
    split = split_by_fraction(scaled, PANEL, "ds", train)
    return sequence_windows(split, ["panel_id", "split"], "ds", MEASURES, length).select(
        "panel_id", "split", "sample", "target_ds", "x", "y")


def _models(panel: DataFrame, length: int, steps: int, train: float) -> DataFrame:
    """One scan and one shuffle: a panel's days become one row, and the rest happens on that row."""
    return next_vector_models(ordered_series(panel, PANEL, "ds", MEASURES), PANEL, length, steps, train)


def multivariate_forecast(panel: DataFrame, length: int = 10, steps: int = 30, train: float = 0.8) -> DataFrame:
    """Per panel, ``steps`` daily forecasts of the five measures in original units from the
    true last window (test days included). A panel too short for a training sample gets the mean
    of its training days, or of all its days where none is for training."""
    days = _models(panel, length, steps, train).select("panel_id", "last_ds", F.posexplode("forecast").alias("at", "values"))
    return days.select("panel_id", (F.col("at") + 1).alias("step"), F.date_add("last_ds", F.col("at") + 1).alias("ds"),
                       *[F.col("values")[i].alias(m) for i, m in enumerate(MEASURES)])


def multivariate_test_error(panel: DataFrame, length: int = 10, train: float = 0.8) -> DataFrame:
    """Per panel: one-step scaled MSE on test samples, and that of the mean training vector. Panels too short
    for a test have no row."""
    return _models(panel, length, 1, train).where("n_test > 0").select("panel_id", "mse", "mse_mean", "n_test")


# DuckDB statements (over a view ``panel_daily``) stating what the jobs above return.

_PANEL_DAYS_SQL = """
days AS (SELECT DISTINCT panel_id, ds, n_orders, n_lines, qty, returned_qty, backorder_qty FROM panel_daily),
split AS (
    SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY ds) AS position,
           count(*) OVER (PARTITION BY panel_id) AS n
    FROM days
)"""

FRACTION_SPLIT_SQL = "WITH" + _PANEL_DAYS_SQL + """
SELECT panel_id, ds, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM split
"""

_SCALED_SQL = ",\n".join(
    f"""        CASE WHEN {m} IS NULL THEN NULL WHEN max({m}) OVER w = min({m}) OVER w THEN 0.0
             ELSE ({m} - min({m}) OVER w) / (max({m}) OVER w - min({m}) OVER w) END AS {m}"""
    for m in MEASURES
)

MINMAX_SCALED_PANEL_SQL = "WITH" + _PANEL_DAYS_SQL + f"""
SELECT panel_id, ds,
{_SCALED_SQL}
FROM days WINDOW w AS (PARTITION BY panel_id)
"""

SEQUENCE_SAMPLES_SQL = "WITH" + _PANEL_DAYS_SQL + f""",
scaled AS (
    SELECT panel_id, ds, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
{_SCALED_SQL}
    FROM split WINDOW w AS (PARTITION BY panel_id)
),
vec AS (SELECT panel_id, split, ds, [n_orders, n_lines, qty, returned_qty, backorder_qty] AS v FROM scaled),
framed AS (
    SELECT panel_id, split, ds AS target_ds, v AS y,
           list(v) OVER (PARTITION BY panel_id, split ORDER BY ds ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x,
           row_number() OVER (PARTITION BY panel_id, split ORDER BY ds) - 11 AS sample
    FROM vec
)
SELECT panel_id, split, CAST(sample AS INTEGER) AS sample, target_ds, x, y FROM framed WHERE sample >= 0
"""
