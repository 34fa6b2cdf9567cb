"""Data-quality jobs: declared checks on staging and the marts, and profiling reports.

The declared checks follow the published rules of the warehouse: thirteen on
the star schema and twenty-seven on staging.  The profiling reports (orphan
keys, missing locations, repeated rows, timeline anomalies, location outliers,
city spellings, payment reconciliation) answer the questions those checks
raise.  Each report is one aggregate job; nothing is collected to the driver.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import stored
from martwright.functions.columns import great_circle_km
from martwright.operators.checks import (
    Check,
    not_null_violations,
    relationship_violations,
    run_checks,
    unique_violations,
)
from martwright.operators.joins import bounded_broadcast
from martwright.operators.keys import surrogate_keys_for
from martwright.plans.dimensions import Dimensions
from martwright.plans.facts import FACT_SALES_BODY, build_fact_sales, star_sql
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql
from martwright.sources.raw import RAW_TABLES, parquet_folder

# --- declared checks -------------------------------------------------------

MART_CHECKS = [
    Check("dim_date", "date_key", "not_null"),
    Check("dim_date", "year", "not_null"),
    Check("dim_date", "month", "not_null"),
    Check("dim_date", "date_key", "unique"),
    Check("fact_sales", "order_id", "not_null"),
    Check("fact_sales", "customer_key", "not_null"),
    Check("fact_sales", "product_key", "not_null"),
    Check("fact_sales", "seller_key", "not_null"),
    Check("fact_sales", "date_key", "not_null"),
    Check("fact_sales", "customer_key", "relationships", "dim_customers", "customer_key"),
    Check("fact_sales", "product_key", "relationships", "dim_products", "product_key"),
    Check("fact_sales", "seller_key", "relationships", "dim_sellers", "seller_key"),
    Check("fact_sales", "date_key", "relationships", "dim_date", "date_key"),
]

STAGING_CHECKS = (
    [Check("stg_orders", c, "not_null") for c in ("order_id", "customer_id")]
    + [Check("stg_order_items", c, "not_null") for c in ("order_id", "order_item_id", "product_id", "seller_id")]
    + [Check("stg_order_reviews", c, "not_null") for c in ("review_id", "order_id", "review_score")]
    + [Check("stg_category_translation", c, "not_null")
       for c in ("product_category_name", "product_category_name_english")]
    + [Check("stg_customers", c, "not_null")
       for c in ("customer_id", "customer_unique_id", "customer_zip_code_prefix")]
    + [Check("stg_sellers", c, "not_null")
       for c in ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")]
    + [Check("stg_geolocation", c, "not_null")
       for c in ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                 "geolocation_city", "geolocation_state")]
    + [Check("stg_orders", "order_id", "unique"),
       Check("stg_category_translation", "product_category_name", "unique"),
       Check("stg_customers", "customer_id", "unique"),
       Check("stg_sellers", "seller_id", "unique")]
)


def mart_tables(staged: Staged, dims: Dimensions, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "dim_customers": dims.customers.df, "dim_sellers": dims.sellers.df,
        "dim_products": dims.products.df, "dim_date": dims.dates.df,
        "fact_sales": fact if fact is not None else build_fact_sales(staged, dims),
    }


def staging_tables(staged: Staged) -> dict[str, DataFrame]:
    return {name: staged.get(name) for name in
            ("stg_orders", "stg_order_items", "stg_order_reviews", "stg_category_translation",
             "stg_customers", "stg_sellers", "stg_geolocation")}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Instance: purchase time of the staged orders."""
    return not_null_violations(staged_from_folder(spark, folder).orders, "order_purchase_ts")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Instance: order ids of the staged orders."""
    return unique_violations(staged_from_folder(spark, folder).orders, "order_id")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Instance: staged items whose product is missing from the staged products."""
    staged = staged_from_folder(spark, folder)
    return relationship_violations(staged.order_items, "product_id", staged.products, "product_id")


def mart_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    dims = Dimensions(staged).build_all()
    # the fact feeds nine checks: store the columns they read once
    checked = dict.fromkeys(c.column_name for c in MART_CHECKS if c.table_name == "fact_sales")
    fact = stored(build_fact_sales(staged, dims).select(*checked), "checked-fact")
    return run_checks(MART_CHECKS, mart_tables(staged, dims, fact))


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(STAGING_CHECKS, staging_tables(staged_from_folder(spark, folder)))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free person keys in byte order of ``customer_unique_id``."""
    customers = staged_from_folder(spark, folder).customers
    return surrogate_keys_for(customers, "customer_unique_id", "U", "person_key").df


# --- profiling reports -----------------------------------------------------

RELATIONSHIPS = [
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    ("stg_order_payments", "order_id", "stg_orders", "order_id"),
    ("stg_order_reviews", "order_id", "stg_orders", "order_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_products", "product_category_name", "stg_category_translation", "product_category_name"),
]


def build_orphan_key_report(staged: Staged) -> DataFrame:
    parts = []
    for child, column, parent, field in RELATIONSHIPS:
        keys = staged.get(child).select(F.col(column).alias("k"))
        orphans = relationship_violations(keys, "k", staged.get(parent), field)
        counted = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("k").alias("orphan_values"))
        nulls = keys.agg(F.count_if(F.col("k").isNull()).alias("null_keys"))
        parts.append(
            counted.select(F.lit(child).alias("child"), F.lit(column).alias("child_column"),
                           F.lit(parent).alias("parent"), "orphan_rows", "orphan_values",
                           F.lit(None).cast("long").alias("null_keys"))
            .unionByName(nulls.select(F.lit(child).alias("child"), F.lit(column).alias("child_column"),
                                      F.lit(parent).alias("parent"), F.lit(None).cast("long").alias("orphan_rows"),
                                      F.lit(None).cast("long").alias("orphan_values"), "null_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("child", "child_column", "parent").agg(
        F.max("orphan_rows").alias("orphan_rows"), F.max("orphan_values").alias("orphan_values"),
        F.max("null_keys").alias("null_keys"))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_orphan_key_report(staged_from_folder(spark, folder))


def build_missing_location_report(staged: Staged) -> DataFrame:
    # distinct padded zips with a point: at most 161,051 five-character values
    known = bounded_broadcast(staged.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip")).distinct().withColumn("located", F.lit(True)))
    entities = staged.customers.select(F.lit("customer").alias("entity"), F.col("customer_state").alias("state"),
                                       F.col("customer_zip_code_prefix").alias("z")).unionByName(
        staged.sellers.select(F.lit("seller").alias("entity"), F.col("seller_state").alias("state"),
                              F.col("seller_zip_code_prefix").alias("z")))
    flagged = entities.join(known, entities["z"] == known["zip"], "left")
    return flagged.groupBy("entity", "state").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("located").isNull()).alias("without_location"))


def missing_location_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_missing_location_report(staged_from_folder(spark, folder))


def build_duplicate_row_report(raw, tables=RAW_TABLES) -> DataFrame:
    parts = []
    for name in tables:
        df = raw(name)
        # grouping on every column treats two NULLs as equal, as the count of distinct rows must
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(grouped.agg(F.lit(name).alias("table_name"), F.sum("copies").cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "distinct_rows",
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_duplicate_row_report(parquet_folder(spark, folder))


ANOMALIES = [
    ("approved_before_purchase", "order_approved_ts", "order_purchase_ts"),
    ("carrier_before_approval", "order_delivered_carrier_ts", "order_approved_ts"),
    ("delivered_before_carrier", "order_delivered_customer_ts", "order_delivered_carrier_ts"),
    ("delivered_before_purchase", "order_delivered_customer_ts", "order_purchase_ts"),
]


def build_order_timeline_anomalies(stg_orders: DataFrame) -> DataFrame:
    # one grouped pass per order: the least status and whether each anomaly holds on any row
    flags = [F.bool_or(F.coalesce(F.col(a) < F.col(b), F.lit(False))).alias(name) for name, a, b in ANOMALIES]
    per_order = stg_orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"), *flags)
    found = F.filter(F.array(*[F.when(F.col(name), F.lit(name)) for name, _, _ in ANOMALIES]),
                     lambda x: x.isNotNull())
    return per_order.select("order_id", F.explode(found).alias("anomaly"), "order_status")


def order_timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return build_order_timeline_anomalies(staged_from_folder(spark, folder).orders)


def build_geolocation_outliers(stg_geolocation: DataFrame, limit_km: float = 100.0) -> DataFrame:
    zip_col = "geolocation_zip_code_prefix"
    means = bounded_broadcast(stg_geolocation.groupBy(F.col(zip_col).alias("z")).agg(
        F.avg("geolocation_lat").alias("mean_lat"), F.avg("geolocation_lng").alias("mean_lng")))
    points = stg_geolocation.groupBy(zip_col, "geolocation_lat", "geolocation_lng").agg(
        F.count(F.lit(1)).alias("copies"))
    located = points.join(means, points[zip_col] == means["z"], "inner").withColumn(
        "distance_km", great_circle_km(F.col("geolocation_lat"), F.col("geolocation_lng"),
                                       F.col("mean_lat"), F.col("mean_lng")))
    return located.where(F.col("distance_km") > limit_km).select(
        zip_col, "geolocation_lat", "geolocation_lng", "distance_km", "copies")


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return build_geolocation_outliers(staged_from_folder(spark, folder).geolocation)


def fold_city_udf():
    """Lower case, accents removed (NFD, combining marks dropped), white space collapsed and trimmed.

    Spark has no Unicode normalisation function, so this small helper runs as a
    vectorised pandas UDF over distinct spellings only.
    """
    def fold(s):
        if s is None:
            return None
        d = unicodedata.normalize("NFD", s.lower())
        return " ".join("".join(ch for ch in d if not unicodedata.combining(ch)).split())

    @F.pandas_udf("string")
    def fold_city(names: pd.Series) -> pd.Series:
        return names.map(fold)

    return fold_city


def build_city_name_variants(raw) -> DataFrame:
    spellings = (
        raw("customers_dataset").select(F.col("customer_city").alias("city"), F.col("customer_state").alias("st"))
        .unionByName(raw("sellers_dataset").select(F.col("seller_city").alias("city"),
                                                   F.col("seller_state").alias("st")))
        .unionByName(raw("geolocation_dataset").select(F.col("geolocation_city").alias("city"),
                                                       F.col("geolocation_state").alias("st")))
        .where(F.col("city").isNotNull())
    )
    # fold each distinct spelling once, then weight it by its row count
    distinct_spellings = spellings.groupBy("city", "st").agg(F.count(F.lit(1)).alias("n"))
    folded = distinct_spellings.select(
        "city", "n", fold_city_udf()("city").alias("norm_city"), F.upper(F.btrim("st", F.lit(" "))).alias("state"))
    return folded.groupBy("norm_city", "state").agg(
        F.count_distinct("city").alias("variants"), F.sum("n").cast("long").alias("rows")
    ).where(F.col("variants") >= 2)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return build_city_name_variants(parquet_folder(spark, folder))


def build_payment_reconciliation(staged: Staged, tolerance: float = 0.01) -> DataFrame:
    nul = F.lit(None)
    rows = (
        staged.orders.select("order_id", F.lit(1).alias("o"), nul.cast("decimal(19,2)").alias("iv"),
                             F.lit(0).alias("i"), nul.cast("decimal(30,8)").alias("pv"), F.lit(0).alias("p"))
        .unionByName(staged.order_items.select(
            "order_id", F.lit(0).alias("o"),
            (F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast("decimal(19,2)").alias("iv"),
            F.lit(1).alias("i"), nul.cast("decimal(30,8)").alias("pv"), F.lit(0).alias("p")))
        .unionByName(staged.order_payments.select(
            "order_id", F.lit(0).alias("o"), nul.cast("decimal(19,2)").alias("iv"), F.lit(0).alias("i"),
            F.col("payment_value").cast("decimal(30,8)").alias("pv"), F.lit(1).alias("p")))
    )
    per_order = rows.groupBy("order_id").agg(
        F.max("o").alias("o"), F.max("i").alias("i"), F.max("p").alias("p"),
        F.sum("iv").cast("decimal(20,2)").alias("items_value"), F.sum("pv").cast("double").alias("paid"))
    diff = F.col("paid") - F.col("items_value").cast("double")
    status = (F.when(F.col("o") == 0, "no_order").when(F.col("i") == 0, "no_items")
              .when(F.col("p") == 0, "no_payment").when(F.abs(diff) <= tolerance, "match").otherwise("mismatch"))
    return per_order.select("order_id", "items_value", "paid", diff.alias("difference"), status.alias("status"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return build_payment_reconciliation(staged_from_folder(spark, folder))


# --- Reference SQL (DuckDB) ---

CHECK_NOT_NULL_SQL = with_staging_sql("select * from stg_orders where order_purchase_ts is null", ("stg_orders",))

CHECK_UNIQUE_SQL = with_staging_sql(
    "select order_id, count(*) as n from stg_orders where order_id is not null group by 1 having count(*) > 1",
    ("stg_orders",))

CHECK_RELATIONSHIPS_SQL = with_staging_sql("""
select i.* from stg_order_items i
where i.product_id is not null and not exists (select 1 from stg_products p where p.product_id = i.product_id)
""", ("stg_order_items", "stg_products"))

SURROGATE_KEYS_SQL = with_staging_sql("""
select 'U' || lpad(cast(row_number() over (order by customer_unique_id) as varchar), 8, '0') as person_key,
       customer_unique_id
from (select distinct customer_unique_id from stg_customers where customer_unique_id is not null)
""", ("stg_customers",))


def _report_sql(checks: list[Check]) -> str:
    parts = []
    for c in checks:
        if c.check_name == "not_null":
            q = f"select count(*) from {c.table_name} where {c.column_name} is null"
        elif c.check_name == "unique":
            q = (f"select count(*) from (select {c.column_name} from {c.table_name} where {c.column_name} "
                 f"is not null group by 1 having count(*) > 1)")
        else:
            q = (f"select count(*) from {c.table_name} t where t.{c.column_name} is not null and not exists "
                 f"(select 1 from {c.parent_name} p where p.{c.parent_field} = t.{c.column_name})")
        parts.append(f"select '{c.table_name}' as table_name, '{c.column_name}' as column_name, "
                     f"'{c.check_name}' as check_name, ({q}) as failures")
    return "select *, failures = 0 as passed from (\n" + "\nunion all\n".join(parts) + "\n)"


MART_QUALITY_REPORT_SQL = star_sql(
    "\n, fact_sales as (" + FACT_SALES_BODY.replace(
        "\n, pay as", "with pay as", 1) + ")\n" + _report_sql(MART_CHECKS))

STAGING_QUALITY_REPORT_SQL = with_staging_sql(_report_sql(STAGING_CHECKS))

ORPHAN_KEY_REPORT_SQL = with_staging_sql("\nunion all\n".join(
    f"""select '{child}' as child, '{col}' as child_column, '{parent}' as parent,
       (select count(*) from {child} c where c.{col} is not null and c.{col} not in
          (select {field} from {parent} where {field} is not null)) as orphan_rows,
       (select count(distinct c.{col}) from {child} c where c.{col} is not null and c.{col} not in
          (select {field} from {parent} where {field} is not null)) as orphan_values,
       (select count(*) from {child} where {col} is null) as null_keys"""
    for child, col, parent, field in RELATIONSHIPS))

MISSING_LOCATION_REPORT_SQL = with_staging_sql("""
, z as (select distinct geolocation_zip_code_prefix as zip from stg_geolocation),
e as (select 'customer' as entity, customer_state as state, customer_zip_code_prefix as zc from stg_customers
      union all select 'seller', seller_state, seller_zip_code_prefix from stg_sellers)
select entity, state, count(*) as records, count(*) filter (where z.zip is null) as without_location
from e left join z on e.zc = z.zip group by 1, 2
""", ("stg_customers", "stg_sellers", "stg_geolocation"))

DUPLICATE_ROW_REPORT_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, (select count(*) from {t}) as rows, "
    f"(select count(*) from (select distinct * from {t})) as distinct_rows, "
    f"(select count(*) from {t}) - (select count(*) from (select distinct * from {t})) as repeated_rows"
    for t in RAW_TABLES)

ORDER_TIMELINE_ANOMALIES_SQL = with_staging_sql("""
, a as (
  select order_id, 'approved_before_purchase' as anomaly from stg_orders where order_approved_ts < order_purchase_ts
  union select order_id, 'carrier_before_approval' from stg_orders where order_delivered_carrier_ts < order_approved_ts
  union select order_id, 'delivered_before_carrier' from stg_orders
        where order_delivered_customer_ts < order_delivered_carrier_ts
  union select order_id, 'delivered_before_purchase' from stg_orders where order_delivered_customer_ts < order_purchase_ts),
s as (select order_id, min(order_status) as order_status from stg_orders group by 1)
select a.order_id, a.anomaly, s.order_status from a join s on a.order_id is not distinct from s.order_id
""", ("stg_orders",))

GEOLOCATION_OUTLIERS_SQL = with_staging_sql("""
, m as (select geolocation_zip_code_prefix as z, avg(geolocation_lat) as mlat, avg(geolocation_lng) as mlng
        from stg_geolocation group by 1),
p as (select geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, count(*) as copies
      from stg_geolocation group by 1, 2, 3),
d as (select p.*, 2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin((radians(mlat) - radians(geolocation_lat)) / 2), 2)
         + cos(radians(geolocation_lat)) * cos(radians(mlat))
           * pow(sin((radians(mlng) - radians(geolocation_lng)) / 2), 2)))) as distance_km
      from p join m on p.geolocation_zip_code_prefix = m.z)
select geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, distance_km, copies from d
where distance_km > 100
""", ("stg_geolocation",))

CITY_NAME_VARIANTS_SQL = """
with s as (
  select customer_city as city, customer_state as st from customers_dataset
  union all select seller_city, seller_state from sellers_dataset
  union all select geolocation_city, geolocation_state from geolocation_dataset),
n as (select city, trim(regexp_replace(strip_accents(lower(city)), '\\s+', ' ', 'g')) as norm_city,
             upper(trim(st, ' ')) as state from s where city is not null)
select norm_city, state, count(distinct city) as variants, count(*) as rows
from n group by 1, 2 having count(distinct city) >= 2
"""

PAYMENT_RECONCILIATION_SQL = with_staging_sql("""
, ids as (select order_id from stg_orders union select order_id from stg_order_items
          union select order_id from stg_order_payments),
i as (select order_id, cast(sum(coalesce(price, 0) + coalesce(freight_value, 0)) as decimal(20,2)) as items_value
      from stg_order_items group by 1),
p as (select order_id, cast(sum(cast(payment_value as decimal(30,8))) as double) as paid
      from stg_order_payments group by 1),
o as (select distinct order_id from stg_orders)
select ids.order_id, i.items_value, p.paid, p.paid - cast(i.items_value as double) as difference,
       case when o.order_id is null then 'no_order' when i.order_id is null then 'no_items'
            when p.order_id is null then 'no_payment'
            when abs(p.paid - cast(i.items_value as double)) <= 0.01 then 'match' else 'mismatch' end as status
from ids left join i on ids.order_id is not distinct from i.order_id
left join p on ids.order_id is not distinct from p.order_id
left join o on ids.order_id is not distinct from o.order_id
""", ("stg_orders", "stg_order_items", "stg_order_payments"))
