"""Prediction jobs built with Spark ML pipelines.

Features are assembled with DataFrame aggregates per order (partial
aggregation, one shuffle per source table), models are Spark ML estimators
trained on the executors, and predictions are scored by the same pipeline.
Examples whose id ends in ``f`` are held out: the model never sees them in
training and only they are scored.

* ``review_score_model``: will a review be low (score 1 or 2)?  Uses delivery
  timing, order contents, payments and products, never the review itself.
* ``delivery_days_model``: days from purchase to delivery, from what is known at
  purchase time (the day of purchase, where buyer and sellers are).
* ``review_text_score_model``: positive or negative review from its words
  (hashed term frequencies weighted by inverse document frequency).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import days_between, great_circle_km
from martwright.plans.dimensions import zip_centroid_table
from martwright.plans.staging import Staged, staged_from_folder
from martwright.sources.raw import parquet_folder

MISSING = -1.0


def held_out(id_col: str) -> F.Column:
    return F.col(id_col).endswith("f")


def _assemble(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def _filled(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in cols],
                     *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in cols])


def order_item_features(staged: Staged) -> DataFrame:
    """Items and sellers per order."""
    return staged.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"))


def order_timing_features(staged: Staged) -> DataFrame:
    o = staged.orders
    one = o.groupBy("order_id").agg(
        F.first("order_status").alias("status"), F.min("order_purchase_ts").alias("p"),
        F.min("order_approved_ts").alias("a"), F.min("order_delivered_carrier_ts").alias("c"),
        F.min("order_delivered_customer_ts").alias("d"), F.min("order_estimated_delivery_ts").alias("e"),
        F.first("customer_id").alias("customer_id"))
    return one.select(
        "order_id", "customer_id",
        (F.col("status") == "delivered").cast("double").alias("is_delivered"),
        F.col("d").isNull().cast("double").alias("no_delivery"),
        (F.col("d") > F.col("e")).cast("double").alias("is_late"),
        # days late on a logarithmic scale, early deliveries negative: a month more matters less than a week at first
        (F.signum(days_between("d", "e")) * F.log1p(F.abs(days_between("d", "e")))).alias("lateness"),
        days_between("d", "p").alias("delivery_days"), days_between("e", "p").alias("promised_days"),
        days_between("a", "p").alias("approval_days"), days_between("c", "a").alias("handover_days"),
        days_between("d", "c").alias("carrier_days"))


def with_group_rate(examples: DataFrame, key: str, label: str, name: str, prior_weight: float) -> DataFrame:
    """Add the smoothed mean label of each example's group, learned from training examples other than itself."""
    training = ~held_out("order_id")
    overall = examples.where(training).agg(F.avg(label)).first()[0] or 0.0
    groups = examples.where(training).groupBy(key).agg(F.sum(label).alias("__sum"), F.count(F.lit(1)).alias("__n"))
    own = training.cast("int")
    others = F.coalesce(F.col("__n"), F.lit(0)) - own
    total = F.coalesce(F.col("__sum"), F.lit(0.0)) - own * F.col(label)
    # a NULL key is a group too, but no join partner: it falls back to the overall mean
    rate = F.when(F.col("__n").isNull(), F.lit(overall)).otherwise(
        (total + F.lit(prior_weight * overall)) / (others + F.lit(prior_weight)))
    return examples.join(groups, key, "left").withColumn(name, rate).drop("__sum", "__n")


REVIEW_FEATURES = ["is_delivered", "no_delivery", "lateness", "is_late", "delivery_days", "seller_low_rate", "n_items",
                   "n_sellers"]


def build_review_score_model(raw_reviews: DataFrame, staged: Staged, seed: int = 11) -> DataFrame:
    known = staged.orders.select("order_id").distinct()
    examples = raw_reviews.join(known, "order_id", "left_semi").groupBy("review_id", "order_id").agg(
        (F.min("review_score") <= 2).cast("double").alias("label"))
    feats = order_timing_features(staged).join(order_item_features(staged), "order_id", "left")
    main_seller = staged.order_items.groupBy("order_id").agg(F.min("seller_id").alias("main_seller"))
    examples = examples.join(main_seller, "order_id", "left")
    examples = with_group_rate(examples, "main_seller", "label", "seller_low_rate", 30.0)
    data = _filled(examples.join(feats, "order_id", "left"), REVIEW_FEATURES)
    # a regularised linear model on standardised features ranks steadily even with few examples
    model = Pipeline(stages=[_assemble(REVIEW_FEATURES),
                             StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
                             LogisticRegression(featuresCol="scaled", maxIter=200, regParam=0.01)]).fit(
        data.where(~held_out("order_id")))
    scored = model.transform(data.where(held_out("order_id")))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_low"))


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_review_score_model(parquet_folder(spark, folder)("order_reviews_dataset"),
                                    staged_from_folder(spark, folder))


# the day carries slow and fast periods of the carriers; the states' own speeds are learned from their codes
DELIVERY_FEATURES = ["day_number", "distance_km", "same_state"]


def _located(places: DataFrame, staged: Staged, state: str, lat: str, lng: str) -> DataFrame:
    """Add the mean point of each place's ``zip``, or of its state where the zip has no location."""
    zips = zip_centroid_table(staged.geolocation)
    states = staged.geolocation.groupBy(F.col("geolocation_state").alias(state)).agg(
        F.avg("geolocation_lat").alias("__lat"), F.avg("geolocation_lng").alias("__lng"))
    # one row per five-character zip and per state
    found = places.join(F.broadcast(zips), places["zip"] == zips["zip_code_prefix"], "left").join(
        F.broadcast(states), state, "left")
    return found.select(*[c for c in places.columns if c != "zip"],
                        F.coalesce(F.col("geolocation_lat").cast("double"), F.col("__lat")).alias(lat),
                        F.coalesce(F.col("geolocation_lng").cast("double"), F.col("__lng")).alias(lng))


def delivery_examples(staged: Staged) -> DataFrame:
    """One row per delivered order: what was known at its purchase, and the days it took (``label``)."""
    orders = staged.orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull()
        & F.col("order_delivered_customer_ts").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_ts",
        days_between("order_delivered_customer_ts", "order_purchase_ts").alias("label")).distinct()
    cust = _located(staged.customers.select(
        "customer_id", F.col("customer_state").alias("c_state"), F.col("customer_zip_code_prefix").alias("zip")),
        staged, "c_state", "c_lat", "c_lng")
    sellers = _located(staged.sellers.select(
        "seller_id", F.col("seller_state").alias("s_state"), F.col("seller_zip_code_prefix").alias("zip")),
        staged, "s_state", "lat", "lng")
    places = staged.order_items.select("order_id", "seller_id").join(sellers, "seller_id", "left").groupBy(
        "order_id").agg(F.avg("lat").alias("s_lat"), F.avg("lng").alias("s_lng"), F.min("s_state").alias("s_state"))
    examples = orders.join(cust, "customer_id").join(places, "order_id").select(
        "order_id", "label", "c_state", "s_state",
        F.datediff(F.col("order_purchase_ts").cast("date"), F.lit("2000-01-01").cast("date")).alias("day_number"),
        great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"),
        (F.col("c_state") == F.col("s_state")).cast("double").alias("same_state"))
    return _filled(examples, DELIVERY_FEATURES)


def build_delivery_days_model(staged: Staged, seed: int = 13) -> DataFrame:
    data = delivery_examples(staged)
    states = ["c_state", "s_state"]
    codes = [f"{c}_code" for c in states]
    model = Pipeline(stages=[
        StringIndexer(inputCols=states, outputCols=codes, handleInvalid="keep"),
        _assemble([*DELIVERY_FEATURES, *codes]),
        GBTRegressor(maxIter=40, maxDepth=4, stepSize=0.2, lossType="absolute", subsamplingRate=0.8, maxBins=64, seed=seed),
    ]).fit(data.where(~held_out("order_id")))
    return model.transform(data.where(held_out("order_id"))).select(
        "order_id", F.col("prediction").alias("predicted_days"))


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_delivery_days_model(staged_from_folder(spark, folder))


def build_review_text_score_model(raw_reviews: DataFrame, seed: int = 17) -> DataFrame:
    examples = raw_reviews.distinct().where(
        F.col("review_comment_message").isNotNull() & F.col("review_comment_message").rlike(r"\p{L}")
        & (F.col("review_score") != 3)).select(
        "review_id", "order_id", (F.col("review_score") >= 4).cast("double").alias("label"),
        F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), "review_comment_message").alias("text"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(maxIter=100, regParam=0.02, elasticNetParam=0.0),
    ])
    model = pipeline.fit(examples.where(~held_out("review_id")))
    return model.transform(examples.where(held_out("review_id"))).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("p_positive"))


def review_text_score_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_review_text_score_model(parquet_folder(spark, folder)("order_reviews_dataset"))
