"""Held-out accuracy of the prediction jobs, at two sizes."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.functions.columns import days_between
from martwright.plans import models
from martwright.plans.staging import staged_from_folder


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def area_under_curve(pairs):
    """The chance that a positive example scores above a negative one, ties counting half."""
    scores, labels = (np.array(side, float) for side in zip(*pairs))
    positive, negative = scores[labels == 1], np.sort(scores[labels == 0])
    below = np.searchsorted(negative, positive, "left") + np.searchsorted(negative, positive, "right")
    return below.mean() / 2 / len(negative)


def test_low_reviews_rank_above_others(spark, folder):
    reviews = spark.read.parquet(f"{folder}/order_reviews_dataset.parquet")
    low = {(r.review_id, r.order_id): r.low for r in reviews.groupBy("review_id", "order_id").agg(
        (F.min("review_score") <= 2).cast("int").alias("low")).collect()}
    rows = models.review_score_model(spark, folder).collect()
    assert all(r.order_id.endswith("f") and 0 <= r.p_low <= 1 for r in rows)
    positives = sum(low[r.review_id, r.order_id] for r in rows)
    # with few low reviews the area itself varies by several hundredths
    least = 0.65 if positives >= 300 else 0.55
    area = area_under_curve([(r.p_low, low[r.review_id, r.order_id]) for r in rows])
    assert area >= least, area


def test_delivery_days_beat_the_median_by_a_fifth(spark, folder):
    days = {r.order_id: r.days for r in staged_from_folder(spark, folder).orders.select("order_id", days_between(
        "order_delivered_customer_ts", "order_purchase_ts").alias("days")).where("days IS NOT NULL").collect()}
    rows = models.delivery_days_model(spark, folder).collect()
    middle = np.median([d for i, d in days.items() if not i.endswith("f")])
    error = np.mean([abs(r.predicted_days - days[r.order_id]) for r in rows])
    plain = np.mean([abs(middle - days[r.order_id]) for r in rows])
    assert error <= 0.8 * plain, error / plain


def test_delivery_features_hold_no_delivery_times():
    assert not [name for name in models.DELIVERY_FEATURES if "days" in name or "deliver" in name]
