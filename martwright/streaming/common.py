"""Shared pieces of the streaming jobs.

Stateful streaming aggregations run in *update* mode: each micro-batch emits
the groups whose totals changed.  ``write_updates`` stores those rows in a
folder named after the batch id, overwriting it when a batch is replayed after
a restart, so progress is exactly-once together with the query checkpoint.
``latest_state`` reads the current totals back: for every key, the row of the
highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sources import fs
from martwright.sources.raw import EXTRA_SCHEMAS, RAW_SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (only when no provider was chosen)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_parquet_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with the table's declared raw schema.

    A micro-batch takes all files that have landed, unless a limit is given.
    """
    schema = {**RAW_SCHEMAS, **EXTRA_SCHEMAS}[table]
    return spark.readStream.schema(schema).options(**file_limit(files_per_batch)).parquet(folder)


def file_limit(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def write_updates(updates: DataFrame, sink: str, checkpoint: str, name: str) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(store).trigger(availableNow=True).queryName(name).start())


def latest_state(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals per key: the row written by the highest batch id."""
    full = f"{schema}, __batch bigint"
    if not fs.exists(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(sink)
    values = [c for c in rows.columns if c not in keys and c not in ("__batch", "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("__batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
