"""From raw documents to packed training sequences, one stored table per stage.

Each stage is a function of the session, the documents its predecessor kept and
the folder with the other input tables (``labels``).  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from martwright.llm.frames import table
from martwright.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a word that is more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, table(spark, folder, "labels")))
    score = scored.columns[len(docs.columns)]
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources count for more, in shuffled order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack everything into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
