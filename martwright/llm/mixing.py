"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to
its target weight.  Every document then draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from its id, so the same document gets the same copies in every run and
on any cluster.  Copies are dealt out by a hash, which shuffles the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import free_name, stored, table
from martwright.operators.joins import lookup_join


def poisson_copies(uniform: Column, mean: Column) -> Column:
    """The Poisson quantile: how many k have a cumulative probability P(X <= k) of at most ``uniform``.

    Works with logarithms, so large means do not underflow.  Terms beyond the
    mean too small to change a double end the count.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.lit(0).alias("n"), (-mean).alias("log_p"), F.exp(-mean).alias("below"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean / k)
        counts = (uniform >= acc["below"]) & ((k <= mean) | (acc["log_p"] > -40))
        return F.struct((acc["n"] + counts.cast("int")).alias("n"), log_p.alias("log_p"),
                        (acc["below"] + F.exp(log_p)).alias("below"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["n"])).otherwise(0)


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5,
                 epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean repetitions per source: ``source``, ``amount`` (characters plus one per document) and ``rate``.

    With ``weights`` each source's target share is its weight over their sum
    and unlisted sources get nothing; otherwise shares are proportional to
    ``amount ** temperature``.  ``epochs`` is the expected size of the mixture
    relative to the corpus.
    """
    amount = F.sum(F.coalesce(F.char_length(text_col), F.lit(0)).cast("long") + 1)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(amount.alias("amount"))
    if weights is None:
        weight = F.pow(F.col("amount"), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("amount").alias("amount"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["amount"] or 0) / total["weight"] if total["weight"] else 0.0
    return sizes.select("source", "amount", (F.col("weight") * scale / F.col("amount")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5,
                epochs: float = 1.0, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """``docs`` with each row repeated by its draw, in shuffled order, plus ``copy_no`` (from 1) and ``target_rate``.

    A NULL source is a source of its own.  Rows with equal ids draw the same
    number.  NULL and empty texts take part like others.  If ``docs`` already
    has a column named like an added one, the added one gets an underscore.
    """
    rates = source_rates(docs, weights, temperature, epochs, source_col, text_col)
    rate, copy, draw, key = (free_name(docs, n) for n in ("target_rate", "copy_no", "draw", "shuffle_key"))
    name = free_name(docs, "rate_source")
    rates = rates.select(F.col("source").alias(name), F.col("rate").alias(rate))
    joined = lookup_join(docs, rates, F.col(source_col).eqNullSafe(F.col(name)), "inner", rates.count()).drop(name)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) * F.lit(2.0 ** -53)
    repeated = joined.withColumn(draw, poisson_copies(uniform, F.col(rate))).where(F.col(draw) > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(draw)))).drop(draw)
    repeated = repeated.withColumn(key, F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(copy)))
    ordered = repeated.repartition(F.col(key)).sortWithinPartitions(key).drop(key)
    return ordered.select(*[f"`{c}`" for c in docs.columns], copy, rate)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that a source's share grows with the square root of its size."""
    return mix_sources(table(spark, folder, "documents"))
