"""Address correction and sales forecasts on hand-worked rows (all made up) and on held-out weeks."""

import datetime

import numpy as np
import pytest

from martwright.plans import addresses, forecast
from martwright.sources.raw import RAW_SCHEMAS


def test_place_of_each_zip(spark):
    points = [
        (1037, "sao  paulo ", "sp"), (1037, "São Paulo", " SP"), (1037, "são paulo", "SP"), (1037, "osasco", "SP"),
        (1037, None, "SP"), (1037, None, "SP"), (1037, None, "SP"), (1037, None, "SP"),
        (20000, "b", "RJ"), (20000, "a", "RJ"), (20000, "a", "MG"),  # all once: the least city, then the least state
        (30000, "Belém", "PA"), (30000, "Belem", "PA"),  # both spellings once
        (40000, "mogi-guacu", None)]
    frame = spark.createDataFrame([(z, 0.0, 0.0, c, s) for z, c, s in points], RAW_SCHEMAS["geolocation_dataset"])
    assert {tuple(r) for r in addresses.zip_places(frame).collect()} == {
        ("01037", "São Paulo", "SP"), ("20000", "A", "MG"), ("30000", "Belem", "PA"), ("40000", "Mogi-Guacu", None)}


def test_steady_sales_are_forecast_exactly_and_steps_are_followed():
    assert forecast.smoothed_level(np.full(60, 7.0)) == pytest.approx(7.0)
    assert forecast.smoothed_level(np.array([3.0])) == 3.0
    assert forecast.smoothed_level(np.repeat([5.0, 50.0], 40)) == pytest.approx(50.0, rel=0.05)


def test_forecast_rows(spark):
    monday = datetime.date(2018, 1, 1)
    weeks = [monday + datetime.timedelta(weeks=i) for i in range(20)]
    rows = [("toys", w, 4) for w in weeks] + [(None, weeks[2], 5), (None, weeks[12], 6), ("new", weeks[15], 9)]
    found = forecast.build_category_sales_forecast(spark.createDataFrame(rows, "category string, week date, items bigint"))
    got = {(r.category, r.week): (r.forecast_items, r.actual_items) for r in found.collect()}
    # the last week is not over, the eight before it are held out, and a category first sold in them has no past
    assert set(got) == {(c, w) for c in ("toys", None) for w in weeks[11:19]}
    assert all(got["toys", w] == (pytest.approx(4.0), 4) for w in weeks[11:19])
    assert [got[None, w][1] for w in weeks[11:19]] == [0, 6, 0, 0, 0, 0, 0, 0]
    assert forecast.build_category_sales_forecast(spark.createDataFrame([], "category string, week date, items bigint")).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, sf_mid):
    large = sf_mid.replace("sf0.01", "sf0.1")
    found = forecast.category_sales_forecast(spark, large).toPandas()
    weekly = {(r.category, r.week): r["items"] for r in forecast.weekly_sales(
        forecast.staged_from_folder(spark, large)).collect()}
    before = found["week"].min() - datetime.timedelta(weeks=1)
    repeated = found["category"].map(lambda c: weekly.get((c, before), 0))
    assert found["actual_items"].sum() >= 1000 and (found["forecast_items"] >= 0).all()
    error = (found["forecast_items"] - found["actual_items"]).abs().sum()
    assert error <= 0.9 * (repeated - found["actual_items"]).abs().sum()
    print("forecast error against repeating the last week:", error / (repeated - found["actual_items"]).abs().sum())
