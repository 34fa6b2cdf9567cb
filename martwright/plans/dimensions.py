"""Dimensions of the star schema: customers, sellers, products and observed dates.

Each dimension gets a gap-free text key (``C00000001`` ...) from
``assign_ordered_keys``, which numbers rows without funnelling them through one
task.  Zip centroids are aggregated once (partial aggregation before the
shuffle) and broadcast: a five-character zip bounds that table to at most
161,051 rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import date_parts_row, round_half_away, to_day
from martwright.operators.joins import bounded_broadcast, lookup_join
from martwright.operators.keys import Keyed, assign_ordered_keys
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql


def zip_centroid_table(stg_geolocation: DataFrame) -> DataFrame:
    """Mean point per padded zip, rounded to two places half away from zero."""
    return stg_geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        round_half_away(F.avg("geolocation_lat")).alias("geolocation_lat"),
        round_half_away(F.avg("geolocation_lng")).alias("geolocation_lng"),
    )


def _with_centroid(entities: DataFrame, zip_col: str, centroids: DataFrame) -> DataFrame:
    c = bounded_broadcast(centroids)
    return entities.join(c, entities[zip_col] == c["zip_code_prefix"], "left").drop("zip_code_prefix")


def customer_rows(stg_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    return _with_centroid(
        stg_customers.select("customer_id", "customer_unique_id",
                             F.col("customer_zip_code_prefix").alias("zip_code")),
        "zip_code", centroids)


def build_dim_customers(stg_customers: DataFrame, centroids: DataFrame) -> Keyed:
    # Records of one person are ordered by customer_id, then by the remaining
    # columns, so the numbering is a total order and reproducible.
    return assign_ordered_keys(customer_rows(stg_customers, centroids),
                               ["customer_unique_id", "customer_id", "zip_code"], "C", "customer_key")


def seller_rows(stg_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    return _with_centroid(stg_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code")),
                          "zip_code", centroids)


def build_dim_sellers(stg_sellers: DataFrame, centroids: DataFrame) -> Keyed:
    return assign_ordered_keys(seller_rows(stg_sellers, centroids), ["seller_id", "zip_code"], "S", "seller_key")


def product_rows(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    # The lookup is one row per category; it is joined like any other side and
    # adaptive execution broadcasts it once it has seen its size.
    named = lookup_join(stg_products, stg_translation, "product_category_name", "left")
    return named.select(
        "product_id", "product_category_name", "product_category_name_english",
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def build_dim_products(stg_products: DataFrame, stg_translation: DataFrame) -> Keyed:
    named = product_rows(stg_products, stg_translation)
    return assign_ordered_keys(named, ["product_id", F.xxhash64(*named.columns).asc()], "P", "product_key")


def day_rows(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    days = stg_orders.select(to_day("order_purchase_ts").alias("full_date")).union(
        stg_reviews.select(to_day("review_creation_date").alias("full_date"))).distinct()
    return days.select(*date_parts_row("full_date"))


def build_dim_date(stg_orders: DataFrame, stg_reviews: DataFrame) -> Keyed:
    return assign_ordered_keys(day_rows(stg_orders, stg_reviews), ["full_date"], "D", "date_key")


@dataclass
class Dimensions:
    """The four dimensions of one refresh, each built (and numbered) once."""

    staged: Staged
    _built: dict[str, Keyed] = field(default_factory=dict)

    def centroids(self) -> DataFrame:
        return zip_centroid_table(self.staged.geolocation)

    def _get(self, name: str, build) -> Keyed:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def build_all(self, names: tuple[str, ...] = ("customers", "sellers", "products", "dates")) -> Dimensions:
        """Number the given dimensions concurrently: their small jobs then share the cluster."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda n: getattr(self, n), names))
        return self

    def use(self, name: str, keyed: Keyed) -> None:
        """Take a dimension that is already built (for instance read back from storage)."""
        self._built[name] = keyed

    @property
    def customers(self) -> Keyed:
        return self._get("dim_customers", lambda: build_dim_customers(self.staged.customers, self.centroids()))

    @property
    def sellers(self) -> Keyed:
        return self._get("dim_sellers", lambda: build_dim_sellers(self.staged.sellers, self.centroids()))

    @property
    def products(self) -> Keyed:
        return self._get("dim_products", lambda: build_dim_products(
            self.staged.products, self.staged.category_translation))

    @property
    def dates(self) -> Keyed:
        return self._get("dim_date", lambda: build_dim_date(self.staged.orders, self.staged.order_reviews))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return zip_centroid_table(staged_from_folder(spark, folder).geolocation)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Dimensions(staged_from_folder(spark, folder)).customers.df


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return Dimensions(staged_from_folder(spark, folder)).sellers.df


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return Dimensions(staged_from_folder(spark, folder)).products.df


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Dimensions(staged_from_folder(spark, folder)).dates.df


# --- Reference SQL (DuckDB) ---

_CENTROIDS_BODY = """
select geolocation_zip_code_prefix as zip_code_prefix,
       cast(round(cast(avg(geolocation_lat) as decimal(38,12)), 2) as decimal(9,2)) as geolocation_lat,
       cast(round(cast(avg(geolocation_lng) as decimal(38,12)), 2) as decimal(9,2)) as geolocation_lng
from stg_geolocation group by 1
"""

ZIP_CENTROIDS_SQL = with_staging_sql(_CENTROIDS_BODY, ("stg_geolocation",))

DIM_CUSTOMERS_SQL = with_staging_sql(f"""
, centroids as ({_CENTROIDS_BODY})
select 'C' || lpad(cast(row_number() over (order by customer_unique_id nulls last, customer_id nulls last,
                                                customer_zip_code_prefix nulls last) as varchar), 8, '0') as customer_key,
       customer_id, customer_unique_id, customer_zip_code_prefix as zip_code,
       c.geolocation_lat, c.geolocation_lng
from stg_customers s left join centroids c on s.customer_zip_code_prefix = c.zip_code_prefix
""", ("stg_customers", "stg_geolocation"))

DIM_SELLERS_SQL = with_staging_sql(f"""
, centroids as ({_CENTROIDS_BODY})
select 'S' || lpad(cast(row_number() over (order by seller_id nulls last, seller_zip_code_prefix nulls last)
                   as varchar), 8, '0') as seller_key,
       seller_id, seller_zip_code_prefix as zip_code, c.geolocation_lat, c.geolocation_lng
from stg_sellers s left join centroids c on s.seller_zip_code_prefix = c.zip_code_prefix
""", ("stg_sellers", "stg_geolocation"))

DIM_PRODUCTS_SQL = with_staging_sql("""
select 'P' || lpad(cast(row_number() over (order by p.product_id nulls last) as varchar), 8, '0') as product_key,
       p.product_id, p.product_category_name, t.product_category_name_english,
       product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
from stg_products p left join stg_category_translation t on p.product_category_name = t.product_category_name
""", ("stg_products", "stg_category_translation"))

DIM_DATE_BODY = """
, days as (select cast(order_purchase_ts as date) as d from stg_orders
           union select cast(review_creation_date as date) from stg_order_reviews)
select 'D' || lpad(cast(row_number() over (order by d nulls last) as varchar), 8, '0') as date_key,
       d as full_date, cast(year(d) as integer) as year, cast(month(d) as integer) as month,
       cast(day(d) as integer) as day, cast(dayofweek(d) as integer) as weekday,
       cast(quarter(d) as integer) as quarter, strftime(d, '%Y-%m-%d') as date_str
from days
"""

DIM_DATE_SQL = with_staging_sql(DIM_DATE_BODY, ("stg_orders", "stg_order_reviews"))
