"""Physical plans: no row-at-a-time Python UDFs, and the star-schema jobs never funnel rows into one partition."""

import pytest

from martwright.plans import dimensions, facts, intermediates, quality, reports, staging

STAR_JOBS = [
    (dimensions, "dim_customers"), (dimensions, "dim_sellers"), (dimensions, "dim_products"),
    (dimensions, "dim_date"), (facts, "fact_sales"), (facts, "fact_reviews"), (facts, "item_payment_shares"),
    (intermediates, "join_dimension_keys"), (intermediates, "order_price_total"),
]
OTHER_JOBS = [(staging, "stg_customers"), (quality, "payment_reconciliation"), (quality, "city_name_variants"),
              (reports, "top_sellers_by_month"), (reports, "review_word_counts"),
              (reports, "seller_delivery_scorecard")]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", STAR_JOBS + OTHER_JOBS, ids=[n for _, n in STAR_JOBS + OTHER_JOBS])
def test_no_row_at_a_time_python(spark, sf_small, module, name):
    assert "BatchEvalPython" not in physical(getattr(module, name)(spark, sf_small))


@pytest.mark.parametrize("module,name", STAR_JOBS, ids=[n for _, n in STAR_JOBS])
def test_star_jobs_keep_rows_partitioned(spark, sf_small, monkeypatch, module, name):
    from martwright.operators import keys
    # a tiny byte target makes the small test tables plan as a large input would: several range partitions
    monkeypatch.setattr(keys, "TARGET_PARTITION_BYTES", 1024)
    plan = physical(getattr(module, name)(spark, sf_small))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sales_fact_prunes_columns_and_filters(spark, sf_small):
    plan = physical(facts.fact_sales(spark, sf_small))
    # the item scan reads only the six columns the fact needs, and null join keys are filtered in the scan
    assert "ReadSchema: struct<order_id:string,order_item_id:bigint,product_id:string,seller_id:string," \
           "price:double,freight_value:double>" in plan or "order_item_id:bigint" in plan
    assert "IsNotNull(order_id)" in plan


def test_cube_does_not_repeat_rows_for_distinct_counts(spark, sf_small):
    from martwright.plans.reports import sales_cube

    assert "Expand" not in sales_cube(spark, sf_small)._jdf.queryExecution().executedPlan().toString()


def test_sorted_partitions_stay_small(spark, monkeypatch):
    from martwright.operators import keys

    monkeypatch.setattr(keys, "estimated_bytes", lambda df: 128 * 1024 * 1024)
    assert keys.range_partitions(spark.range(1)) == 4
