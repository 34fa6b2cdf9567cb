"""Backlog, stored status history and streamed status board on a few hand-worked orders (all made up)."""

import datetime
import random

import pytest

from martwright.plans import order_history
from martwright.streaming import status

SCHEMA = "order_id string, change_seq bigint, order_status string, changed_at string"
CHANGES = [
    ("a", 1, "Created", "2018-01-30 10:00:00"), ("a", 2, "approved", "2018-01-30 12:00:00"),
    ("a", 2, "approved", "2018-01-30 12:00:00"), ("a", 3, " shipped", "2018-02-02 00:00:00"),
    ("b", 1, "approved", "2018-01-31 23:59:59"), ("b", 2, "approved", "2018-02-01 00:00:00"),
    ("c", 2, "shipped", "2018-02-01 08:00:00"), ("c", 1, "created", "2018-02-01 08:00:00"),
]


def day(text):
    return datetime.date.fromisoformat(text)


def test_backlog_of_each_day(spark):
    got = {(r.day.isoformat()[5:], r.order_status): (r.orders, r.avg_days) for r in
           order_history.build_daily_order_backlog(spark.createDataFrame(CHANGES, SCHEMA)).collect()}
    assert got == {
        ("01-30", "approved"): (1, 0.0), ("01-31", "approved"): (2, 0.5),
        ("02-01", "approved"): (2, 1.0), ("02-01", "shipped"): (1, 0.0),
        ("02-02", "approved"): (1, 1.0), ("02-02", "shipped"): (2, 0.5)}
    assert order_history.build_daily_order_backlog(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", [None, 1])
def test_board_is_the_same_for_any_order_of_arrival(spark, tmp_path, seed):
    rows = list(CHANGES) + CHANGES[:3]
    if seed:
        random.Random(seed).shuffle(rows)
    landing = tmp_path / "landing"
    for i in range(0, len(rows), 4):  # a run after each file is a stop and a restart
        spark.createDataFrame(rows[i : i + 4], SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        status.status_board_stream(spark, str(landing), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    got = {(r.order_id, r.order_status, str(r.changed_at), r.changes) for r in status.status_board_result(
        spark, str(tmp_path / "sink")).collect()}
    assert got == {("a", "shipped", "2018-02-02 00:00:00", 3), ("b", "approved", "2018-02-01 00:00:00", 2),
                   ("c", "shipped", "2018-02-01 08:00:00", 2)}
