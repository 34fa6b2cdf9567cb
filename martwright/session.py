"""Session helpers: recommended settings and the shared scratch folder.

Stored tables, streaming checkpoints and lineage cuts all live under one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
the library only picks a folder of its own when that setting is absent and the
session runs in local mode (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# ids are random hexadecimal text, which this codec stores in half the bytes that the default takes
STORED_CODEC = "zstd"

RECOMMENDED_CONF = {
    # adaptive execution re-plans joins, coalesces small partitions and splits skewed ones
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # ANSI mode makes malformed time text fail the job instead of turning into NULL
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "martwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is created and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder would be lost with its executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="martwright-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_root(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage by writing ``df`` to the shared checkpoint folder, computing it only once.

    An eager checkpoint counts the rows and then writes them; persisting first
    lets both passes read the same computed partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = cached.checkpoint(eager=True)
    cached.unpersist()
    return frozen


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs read the table instead of computing it again, a lost executor
    costs no more than the tasks it was running, and nothing stays cached in the
    session.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", STORED_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
