"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from martwright.plans import (
    addresses,
    dimensions,
    facts,
    intermediates,
    order_documents,
    order_history,
    profile,
    quality,
    release,
    reports,
    staging,
)
from oracle import assert_same, duck

QUERIES = {
    addresses: ["address_cleanup"],
    staging: ["stg_customers", "stg_geolocation", "stg_sellers", "stg_orders", "stg_order_items",
              "stg_order_payments", "stg_order_reviews", "stg_products", "stg_category_translation"],
    dimensions: ["zip_centroids", "dim_customers", "dim_sellers", "dim_products", "dim_date"],
    facts: ["order_payment_totals", "item_payment_shares", "fact_sales", "fact_reviews"],
    quality: ["check_not_null", "check_unique", "check_relationships", "mart_quality_report",
              "staging_quality_report", "surrogate_keys", "orphan_key_report", "missing_location_report",
              "duplicate_row_report", "order_timeline_anomalies", "geolocation_outliers", "city_name_variants",
              "payment_reconciliation"],
    reports: ["monthly_sales_by_category", "daily_order_summary", "seller_sales_summary", "seller_review_scores",
              "category_review_scores", "payment_type_mix", "order_status_funnel", "delivery_performance_by_state",
              "late_delivery_orders", "freight_ratio_by_category", "top_sellers_by_month", "top_products_by_category",
              "running_revenue_by_seller", "seller_customer_distance", "multi_seller_orders", "category_basket_pairs",
              "review_response_times", "review_word_counts", "seller_delivery_scorecard",
              "sales_cube"],
    order_documents: ["order_documents"],
    release: ["anonymised_order_release"],
    profile: ["raw_table_profile"],
    order_history: ["order_status_transitions", "daily_order_backlog"],
    intermediates: ["join_order_items", "join_review_items", "join_zip_centroid", "join_category_lookup",
                    "join_payment_totals", "join_dimension_keys", "join_date_key", "distinct_days", "union_dates",
                    "sort_dates", "order_price_total"],
}
CASES = [(m, n) for m, names in QUERIES.items() for n in names]


@pytest.fixture(scope="module")
def cons(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, cons, data, module, name):
    folder, con = cons[data]
    df = getattr(module, name)(spark, folder)
    assert_same(df, con, getattr(module, f"{name.upper()}_SQL"))
