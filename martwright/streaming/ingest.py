"""Appending CSV export files to raw tables as they land.

Each table has its own landing folder and a declared schema.  A Structured
Streaming file source picks up new files, the same missing-value rules as the
batch loader apply, and a Parquet file sink appends the rows together with the
name of the file they came from.  The checkpoint remembers which files were
processed and the sink's commit log which batches were written, so a restart
neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martwright.sources.csv_folder import MISSING_TOKENS, _columns_of
from martwright.sources.raw import RAW_SCHEMAS
from martwright.streaming.common import file_limit, run_to_end


def ingest_csv_stream(spark: SparkSession, landing: str, table: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    cols = _columns_of(RAW_SCHEMAS[table])
    text = StructType([StructField(c, StringType()) for c, _ in cols])
    stream = (spark.readStream.schema(text)
              .options(header=True, multiLine=True, escape='"', quote='"', encoding="UTF-8", emptyValue="",
                       mode="FAILFAST", **file_limit(files_per_batch))
              .csv(landing))
    typed = [(F.when(F.col(c).isin(MISSING_TOKENS), F.lit(None)).otherwise(F.col(c))).cast(t).alias(c)
             for c, t in cols]
    rows = stream.select(*typed, F.col("_metadata.file_name").alias("source_file"))
    q = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName(f"ingest_{table}").start(target))
    run_to_end(q)


def ingest_summary(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Rows and files appended so far per table, from the appended tables themselves."""
    parts = []
    for table, target in targets.items():
        parts.append(spark.read.parquet(target).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_ingested"),
            F.count_distinct("source_file").alias("files_ingested")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
