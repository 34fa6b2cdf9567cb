"""Forecasting how many items of each category will sell, for the weeks after the known ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.facts import product_categories
from martwright.plans.staging import Staged, staged_from_folder
from martwright.session import stored

AHEAD = 8
# how much of a category's level each new week decides
WEIGHTS = np.array([0.03, 0.06, 0.12, 0.25, 0.5, 1.0])
# past weeks from which each weight had to forecast the following ones
TRIALS = 26


def smoothed_level(items: np.ndarray, ahead: int = AHEAD) -> float:
    """The level of a weekly series by exponential smoothing, with the weight that forecast its own past best.

    Each weight forecast the mean of the ``ahead`` weeks after each of the last
    ``TRIALS`` possible weeks; the one with the smallest absolute errors is used.
    """
    levels = np.empty((len(items), len(WEIGHTS)))
    # a young series is averaged before its first weeks can dominate
    level, seen = np.zeros(len(WEIGHTS)), np.zeros(len(WEIGHTS))
    for week, sold in enumerate(items):
        seen = 1 + (1 - WEIGHTS) * seen
        level = level + (sold - level) / seen
        levels[week] = level
    origins = np.arange(max(0, len(items) - ahead - TRIALS), len(items) - ahead)
    if not len(origins):
        return float(np.mean(items))
    sums = np.concatenate([[0], np.cumsum(items)])
    later = (sums[origins + ahead + 1] - sums[origins + 1]) / ahead
    errors = np.abs(levels[origins] - later[:, None]).sum(axis=0)
    return float(levels[-1, errors.argmin()])


def weekly_sales(staged: Staged) -> DataFrame:
    """Items sold per English category (NULL is one of its own) and week, from orders with a purchase time."""
    orders = staged.orders.where("order_purchase_ts IS NOT NULL").select(
        "order_id", F.trunc(F.col("order_purchase_ts").cast("date"), "week").alias("week"))
    sold = orders.join(staged.order_items.select("order_id", "product_id"), "order_id")
    # counted per product first, so that a product's sales meet its category once a week
    counts = sold.groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("items"))
    return counts.join(product_categories(staged), "product_id", "left").groupBy("category", "week").agg(F.sum("items").alias("items"))


def build_category_sales_forecast(weekly: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Forecast and actual items for the last ``ahead`` whole weeks, each category fitted by a task of its own.

    The fit sees only the weeks before those.  A category has one row per week
    however much it sells, so no group is large.
    """
    weekly = stored(weekly, "weekly-sales")
    last = weekly.agg(F.max("week")).first()[0]
    schema = "category string, week date, forecast_items double, actual_items bigint"
    if last is None:
        return weekly.sparkSession.createDataFrame([], schema)
    held_out = pd.date_range(end=pd.Timestamp(last) - pd.Timedelta(weeks=1), periods=ahead, freq="7D")

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        sold = rows.assign(week=pd.to_datetime(rows["week"])).set_index("week")["items"]
        known = sold[sold.index < held_out[0]]
        if known.empty:
            return pd.DataFrame(columns=["category", "week", "forecast_items", "actual_items"])
        weeks = pd.date_range(known.index.min(), held_out[0] - pd.Timedelta(weeks=1), freq="7D")
        level = smoothed_level(known.reindex(weeks, fill_value=0).to_numpy(float), ahead)
        return pd.DataFrame({"category": rows["category"].iloc[0], "week": held_out.date, "forecast_items": level,
                             "actual_items": sold.reindex(held_out, fill_value=0).to_numpy()})

    return weekly.groupBy("category").applyInPandas(forecast, schema)


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return build_category_sales_forecast(weekly_sales(staged_from_folder(spark, folder)))
