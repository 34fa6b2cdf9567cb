"""Small DataFrame helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (ignoring case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs read the table instead of computing it again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """Join ``rows`` to facts about their group when one group may hold a large part of all rows.

    ``groups`` is a stored table with one row per ``key`` and the number of
    members in ``size``.  At most ``share`` groups can each hold more than
    1/``share`` of the members; those are broadcast and their rows stay where
    they are.  The other groups are small enough for an ordinary join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * share > total
    hot = F.broadcast(groups.where(is_hot))
    cold = rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key)
    return rows.join(hot, key).unionByName(cold)
