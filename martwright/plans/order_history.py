"""How orders move from one status to the next: reports, and a stored history of exported statuses."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import cast_wall_clock, month_start, normalize_case, seconds_between
from martwright.operators.ranking import exact_median_by_group
from martwright.session import stored
from martwright.sources import fs
from martwright.sources.raw import parquet_folder
from martwright.sources.store import TableStore


def status_changes(history: DataFrame) -> DataFrame:
    """The distinct status changes, with ``order_status`` cleaned and ``at`` as a wall-clock time."""
    return exported_changes(history.distinct())


def exported_changes(history: DataFrame) -> DataFrame:
    """Like ``status_changes``, but with a change as often as it was exported."""
    return history.select(
        "order_id", "change_seq", normalize_case("order_status", upper=False, trim=True).alias("order_status"),
        cast_wall_clock("changed_at").alias("at"))


def status_transitions(history: DataFrame) -> DataFrame:
    """One row per status change that follows another of its order, with the hours waited in between.

    Changes count once however often they were exported, ordered by time and
    then by their number within the order.
    """
    changes = status_changes(history).withColumnRenamed("order_status", "to_status")
    # an order has a handful of changes, so no window is large
    in_order = Window.partitionBy("order_id").orderBy("at", "change_seq")
    return changes.select(
        "order_id", month_start("at").alias("month"), F.lag("to_status").over(in_order).alias("from_status"), "to_status",
        (seconds_between("at", F.lag("at").over(in_order)) / 3600).alias("hours"),
        F.row_number().over(in_order).alias("n")).where("n > 1").drop("n")


def build_order_status_transitions(history: DataFrame) -> DataFrame:
    """Transitions per month and pair of statuses, and how long orders had waited for them."""
    group = F.struct("month", "from_status", "to_status").alias("group")
    moves = stored(status_transitions(history).select(group, "order_id", "hours"), "transitions")
    counts = moves.groupBy("group").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"),
        F.max("hours").alias("max_hours"))
    return counts.join(exact_median_by_group(moves, "group", "hours", "median_hours"), "group").select(
        "group.*", "transitions", "orders", "median_hours", "max_hours")


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return build_order_status_transitions(parquet_folder(spark, folder)("order_status_history"))


ORDER_STATUS_TRANSITIONS_SQL = """
with c as (select distinct * from order_status_history),
t as (select order_id, change_seq, lower(trim(order_status, ' ')) as to_status, cast(changed_at as timestamp) as ts from c),
m as (select order_id, cast(date_trunc('month', ts) as date) as month, lag(to_status) over w as from_status, to_status,
             (epoch_us(ts) - epoch_us(lag(ts) over w)) / 3.6e9 as hours, row_number() over w as n
      from t window w as (partition by order_id order by ts, change_seq))
select month, from_status, to_status, count(*) as transitions, count(distinct order_id) as orders,
       median(hours) as median_hours, max(hours) as max_hours
from m where n > 1 group by 1, 2, 3
"""


def build_daily_order_backlog(history: DataFrame) -> DataFrame:
    """Orders in each status at the end of every calendar day, and how many days ago on average they took it on.

    Each stay in a status adds one order on its first day and takes it away on
    the day of the next change.  Running sums of these turn a few rows per
    status and day into the backlog; no order is repeated for each day it waits.
    """
    at_night = status_changes(history).groupBy("order_id", F.to_date("at").alias("day")).agg(
        F.max_by("order_status", F.struct("at", "change_seq")).alias("order_status"))
    since = F.unix_date("day").cast("long")
    ends = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    moves = at_night.select("order_status", F.array(
        F.struct("day", F.lit(1).cast("long").alias("orders"), since.alias("since")),
        F.struct(ends.alias("day"), F.lit(-1).cast("long").alias("orders"), (-since).alias("since"))).alias("moves"))
    sums = stored(moves.select("order_status", F.inline("moves")).where("day IS NOT NULL").groupBy("order_status", "day").agg(
        F.sum("orders").alias("orders"), F.sum("since").alias("since")), "status-moves")
    last = sums.agg(F.max("day")).first()[0]
    # one row per status and day from here on
    days = sums.groupBy("order_status").agg(F.min("day").alias("first")).select(
        "order_status", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    so_far = Window.partitionBy("order_status").orderBy("day")
    running = days.join(sums, ["order_status", "day"], "left").select(
        "day", "order_status", F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("orders"),
        F.sum(F.coalesce("since", F.lit(0))).over(so_far).alias("since"))
    return running.where("orders > 0").select(
        "day", "order_status", "orders", (F.unix_date("day") - F.col("since") / F.col("orders")).alias("avg_days"))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return build_daily_order_backlog(parquet_folder(spark, folder)("order_status_history"))


DAILY_ORDER_BACKLOG_SQL = """
with s as (select order_id, change_seq, lower(trim(order_status, ' ')) as order_status, cast(changed_at as timestamp) as ts
           from (select distinct * from order_status_history)),
e as (select order_id, order_status, cast(ts as date) as since,
             lead(cast(ts as date)) over (partition by order_id order by ts, change_seq) as until from s),
d as (select cast(unnest(generate_series(min(since), max(since), interval 1 day)) as date) as day from e)
select day, order_status, count(*) as orders, avg(day - since) as avg_days
from d join e on day >= since and (until is null or day < until) group by 1, 2
"""


CURRENT_STATUS, CLOSED_STATUS = "order_status_current", "order_status_closed"


def merge_status_export(store: TableStore, export: DataFrame, day: datetime.date) -> None:
    """Merge one export (``order_id``, ``order_status``) into the stored history of versions.

    An order whose status differs from its current version closes that version
    on ``day`` and opens a new one.  Merging the same export again changes
    nothing; an order missing from it keeps its version.  The current versions
    are written anew, closed ones only added, and both are published together.
    """
    date = F.lit(day).cast("date")
    new = export.select("order_id", F.col("order_status").alias("new_status"))
    if store.has(CURRENT_STATUS):
        both = store.read(CURRENT_STATUS).join(new, "order_id", "full")
    else:
        both = new.select("order_id", F.lit(None).cast("string").alias("order_status"),
                          F.lit(None).cast("date").alias("valid_from"), "new_status")
    opens = F.col("valid_from").isNull() | F.coalesce(F.col("new_status") != F.col("order_status"), F.lit(False))
    status = F.coalesce("new_status", "order_status")
    version = F.struct(status.alias("order_status"), F.when(opens, date).otherwise(F.col("valid_from")).alias("valid_from"),
                       F.lit(None).cast("date").alias("valid_to"), F.lit(False).alias("closed"))
    # a version opened by an earlier export of the same day never held at the end of one
    ended = F.when(opens & (F.col("valid_from") < date), F.struct(
        "order_status", "valid_from", date.alias("valid_to"), F.lit(True).alias("closed")))
    rows = both.select("order_id", F.inline(F.array_compact(F.array(version, ended))))
    path, _ = store.write("order_status_versions", rows, store.new_version(), partition_by=["closed"], rows=0)
    parts = {name: f"{path}/closed={flag}" for name, flag in ((CURRENT_STATUS, "false"), (CLOSED_STATUS, "true"))}
    there = {name: part for name, part in parts.items() if fs.exists(store.spark, part)}
    if CLOSED_STATUS in there:
        there[CLOSED_STATUS] = [*store.folders(CLOSED_STATUS), there[CLOSED_STATUS]] if store.has(CLOSED_STATUS) else [
            there[CLOSED_STATUS]]
    if there:
        store.commit(there, {"layer": "status history", "day": day.isoformat()})


def status_versions(store: TableStore) -> DataFrame:
    """All versions so far: ``order_id, order_status, valid_from, valid_to`` (NULL for the current one)."""
    columns = ["order_id", "order_status", "valid_from", "valid_to"]
    current = store.read(CURRENT_STATUS).select(*columns)
    return current.unionByName(store.read(CLOSED_STATUS).select(*columns)) if store.has(CLOSED_STATUS) else current
