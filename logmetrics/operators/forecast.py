"""Seven-day forecast of requests per device class from the daily history.

Daily counts per (device, day) are tiny next to the logs (classes x days), so each
class's history is fitted in one pandas group: a least-squares line plus a
day-of-week effect over its whole main history. That runs from the first to the last day
with at least ``min_share`` of a typical day's traffic. The typical day is the one that
the median request falls on, so rows dated years off by bad server clocks move neither
end, however many such days there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators import metrics

FORECAST_DDL = "device STRING, date DATE, forecast DOUBLE"


def main_history(daily_totals: DataFrame, min_share: float = 0.1) -> tuple[dt.date, dt.date] | None:
    """First and last day whose total is at least ``min_share`` of the total of the day
    that the median request falls on."""
    typical = daily_totals.agg(F.percentile("value", F.lit(0.5), F.col("value"))).collect()[0][0]
    if typical is None:
        return None
    return tuple(daily_totals.where(F.col("value") >= F.lit(min_share * typical)).agg(F.min("day"), F.max("day")).collect()[0])


def _fit_and_predict(start: dt.date, horizon: int, origin: dt.date):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        device = pdf["device"].iloc[0]
        days = pd.date_range(start, origin, freq="D")
        y = pdf.set_index(pd.to_datetime(pdf["day"]))["value"].reindex(days, fill_value=0).to_numpy(float)
        t = np.arange(len(days), dtype=float)

        def design(ts, dates):
            dow = np.zeros((len(ts), 6))
            for i, d in enumerate(dates):
                if d.dayofweek < 6:
                    dow[i, d.dayofweek] = 1.0
            return np.column_stack([np.ones(len(ts)), ts, dow])

        x = design(t, days)
        ridge = 1e-3 * np.eye(x.shape[1])
        coef = np.linalg.solve(x.T @ x + ridge, x.T @ y)
        future = pd.date_range(origin + dt.timedelta(days=1), periods=horizon, freq="D")
        pred = design(np.arange(len(days), len(days) + horizon, dtype=float), future) @ coef
        return pd.DataFrame(
            {"device": device, "date": [d.date() for d in future], "forecast": np.clip(pred, 0.0, None)}
        )

    return fit


def device_forecast(logs: DataFrame, horizon: int = 7, min_share: float = 0.1) -> DataFrame:
    """``device, date, forecast``: expected requests per device class for each of the
    ``horizon`` days after the main history."""
    daily = metrics.daily_counts(logs, "device").select("device", metrics.as_date("date").alias("day"), "value")
    history = main_history(daily.where("day is not null").groupBy("day").agg(F.sum("value").alias("value")), min_share)
    if history is None:
        return logs.sparkSession.createDataFrame([], FORECAST_DDL)
    start, origin = history
    main = daily.where(F.col("day").between(F.lit(start), F.lit(origin)))
    return main.groupBy("device").applyInPandas(_fit_and_predict(start, horizon, origin), FORECAST_DDL)
