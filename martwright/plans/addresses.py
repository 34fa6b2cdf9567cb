"""Correcting the city and state of customers and sellers by the location points of their zip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import normalize_case, pad_zip, title_case
from martwright.operators.joins import bounded_broadcast
from martwright.plans.quality import fold_city_udf
from martwright.plans.staging import Staged, _title_sql, with_staging_sql
from martwright.sources.raw import RawSource, parquet_folder


def tidy_city(city: str) -> Column:
    """White space runs as one space, none at the ends, in title case."""
    return title_case(F.btrim(F.regexp_replace(city, r"\s+", " ")))


def zip_places(geolocation: DataFrame) -> DataFrame:
    """The city and state of each zip: the pair with the most points, in its most frequent spelling.

    Cities that differ only in accents, case or spacing are one.  Ties go to the
    city, state and spelling that come first by code point.  Accents are folded
    once per distinct spelling in a zip, not once per point.
    """
    spellings = geolocation.where("geolocation_city IS NOT NULL").groupBy(
        pad_zip("geolocation_zip_code_prefix").alias("zip"), tidy_city("geolocation_city").alias("city"),
        normalize_case("geolocation_state", upper=True, trim=True).alias("state")).agg(F.count(F.lit(1)).alias("points"))
    cities = spellings.withColumn("plain", fold_city_udf()("city")).groupBy("zip", "plain", "state").agg(
        F.sum("points").alias("points"), F.min_by("city", F.struct(-F.col("points"), "city")).alias("city"))
    best = F.min_by(F.struct("city", "state"), F.struct(-F.col("points"), "plain", "state"))
    return cities.groupBy("zip").agg(best.alias("place")).select("zip", "place.*")


def build_address_cleanup(raw: RawSource) -> DataFrame:
    """Every customer and seller record with its corrected address and whether that differs from the staged one."""
    staged = Staged(raw)
    records = staged.customers.select(
        F.lit("customer").alias("source"), F.col("customer_id").alias("id"), F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("old_city"), F.col("customer_state").alias("old_state")).unionByName(
        staged.sellers.select(
            F.lit("seller").alias("source"), F.col("seller_id").alias("id"), F.col("seller_zip_code_prefix").alias("zip"),
            F.col("seller_city").alias("old_city"), F.col("seller_state").alias("old_state")))
    # five characters bound the number of zips
    found = records.join(bounded_broadcast(zip_places(raw("geolocation_dataset")).withColumn("known", F.lit(True))), "zip", "left")
    same = F.col("city").eqNullSafe(F.col("old_city")) & F.col("state").eqNullSafe(F.col("old_state"))
    return found.select(
        "source", "id", F.when(F.col("known"), F.col("city")).otherwise(F.col("old_city")).alias("city"),
        F.when(F.col("known"), F.col("state")).otherwise(F.col("old_state")).alias("state"),
        F.when(F.col("known").isNull(), "unknown zip").when(same, "kept").otherwise("corrected").alias("outcome"))


def address_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return build_address_cleanup(parquet_folder(spark, folder))


_TIDY_SQL = _title_sql("trim(regexp_replace(geolocation_city, '\\s+', ' ', 'g'), ' ')")
ADDRESS_CLEANUP_SQL = with_staging_sql(f"""
, g as (select lpad(cast(geolocation_zip_code_prefix as varchar), 5, '0') as zip, {_TIDY_SQL} as city,
               upper(trim(geolocation_state, ' ')) as state from geolocation_dataset where geolocation_city is not null),
p as (select *, strip_accents(lower(city)) as plain from g),
n as (select *, count(*) over (partition by zip, plain, state) as points,
             count(*) over (partition by zip, plain, state, city) as spelled from p),
b as (select distinct on (zip) zip, city, state from n order by zip, points desc, plain, state, spelled desc, city),
r as (select 'customer' as source, customer_id as id, customer_zip_code_prefix as zip, customer_city as city,
             customer_state as state from stg_customers
      union all select 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state from stg_sellers)
select source, id, case when b.zip is null then r.city else b.city end as city,
       case when b.zip is null then r.state else b.state end as state,
       case when b.zip is null then 'unknown zip' when b.city is not distinct from r.city
            and b.state is not distinct from r.state then 'kept' else 'corrected' end as outcome
from r left join b on r.zip = b.zip
""", ("stg_customers", "stg_sellers"))
