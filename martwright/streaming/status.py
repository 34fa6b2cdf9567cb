"""The current status of every order from a stream of status changes.

Streaming state holds one row per order and change number, so a change that
arrives again replaces itself, and one that arrives late takes its place among
the others.  The board is derived from that state, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import cast_wall_clock, normalize_case
from martwright.streaming.common import latest_state, read_parquet_stream, run_to_end, use_rocksdb_state, write_updates

_CHANGE_STATE = "order_id string, change_seq bigint, last struct<at: timestamp_ntz, order_status: string>"


def status_board_stream(spark: SparkSession, changes_in: str, sink: str, checkpoint: str) -> None:
    """Take in all changes that have landed since the last run."""
    use_rocksdb_state(spark)
    changes = read_parquet_stream(spark, changes_in, "order_status_history").select(
        "order_id", "change_seq", F.struct(
            cast_wall_clock("changed_at").alias("at"),
            normalize_case("order_status", upper=False, trim=True).alias("order_status")).alias("change"))
    state = changes.groupBy("order_id", "change_seq").agg(F.max("change").alias("last"))
    run_to_end(write_updates(state, sink, checkpoint, "status_board"))


def status_board_result(spark: SparkSession, sink: str) -> DataFrame:
    """Each order's latest status, when it took it on, and how many changes it has had."""
    state = latest_state(spark, sink, ["order_id", "change_seq"], _CHANGE_STATE)
    latest = F.max(F.struct("last.at", "change_seq", "last.order_status")).alias("latest")
    return state.groupBy("order_id").agg(latest, F.count(F.lit(1)).alias("changes")).select(
        "order_id", "latest.order_status", F.col("latest.at").alias("changed_at"), "changes")
