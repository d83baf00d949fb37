"""Direct per-series computation of the forecast run with pandas and NumPy, used as the
independent check of the Spark jobs. The ridge here is solved as one augmented least-squares
problem (no centring), a different route to the same minimum."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

KEYS = ["part_id", "location_id", "stream_id"]


def valid_rows(hist: pd.DataFrame) -> pd.DataFrame:
    text = hist["date_key"].astype("Int64").astype("string")
    ds = pd.to_datetime(text, format="%Y%m%d", errors="coerce")
    ok = ds.notna() & (text.str.len() == 8) & (ds.dt.strftime("%Y%m%d") == text)
    out = hist.assign(ds=ds.dt.date)
    out = out[ok.fillna(False) & (out["forecast_flag"] == "Y")]
    return out.dropna(subset=KEYS).assign(qty=out["qty"].fillna(0.0))


def ridge_fit(y: np.ndarray, lags: int, alpha: float) -> tuple[float, np.ndarray]:
    n = len(y)
    rows = np.array([[y[t - i] for i in range(1, lags + 1)] for t in range(lags, n)])
    target = y[lags:]
    a = np.hstack([np.ones((len(rows), 1)), rows])
    pen = np.hstack([np.zeros((lags, 1)), np.sqrt(alpha) * np.eye(lags)])
    sol, *_ = np.linalg.lstsq(np.vstack([a, pen]), np.concatenate([target, np.zeros(lags)]), rcond=None)
    return float(sol[0]), sol[1:]


def forecast_series(y: np.ndarray, lags: int, alpha: float, steps: int) -> np.ndarray:
    b, c = ridge_fit(y, lags, alpha)
    hist = list(y)
    out = []
    for _ in range(steps):
        nxt = b + sum(c[i] * hist[-1 - i] for i in range(lags))
        hist.append(nxt)
        out.append(nxt)
    return np.array(out)


def demand_forecast(hist: pd.DataFrame, start: dt.date, cutoff: dt.date, lags: int = 24, alpha: float = 1.0,
                    steps: int = 180, add_mean: bool = False) -> pd.DataFrame:
    valid = valid_rows(hist)
    days = pd.date_range(start, cutoff - dt.timedelta(days=1), freq="D").date
    fdays = pd.date_range(cutoff, periods=steps, freq="D")
    rows = []
    for key, g in valid.groupby(KEYS):
        daily = g.groupby("ds")["qty"].sum()
        y = np.array([daily.get(d, 0.0) for d in days], dtype=float)
        pred = forecast_series(y, lags, alpha, steps)
        pred = np.where(pred < 0.1, 0.0, pred)
        hm = pd.Series(y, index=pd.to_datetime(days)).groupby(lambda t: (t.year, t.month)).sum()
        fm = pd.Series(pred, index=fdays).groupby(lambda t: (t.year, t.month)).sum()
        cap = 3 * hm.std(ddof=1) + (hm.mean() if add_mean else 0.0)
        for (yy, mm), v in hm.items():
            rows.append((*key, yy, mm, float(np.round(v, 2)), "history"))
        for (yy, mm), v in fm.items():
            v = cap if (not np.isnan(cap) and v > cap) else v
            rows.append((*key, yy, mm, float(np.round(v, 2)), "forecast"))
    return pd.DataFrame(rows, columns=KEYS + ["year", "month", "value", "kind"])
