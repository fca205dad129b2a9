"""Check the physical plan properties that the jobs need in order to scale."""

import re

from martwright.plans import queries as plans
from martwright.plans.facts import compute_kpis
from martwright.reports import queries as reports
from tests.support import (
    NO_BROADCAST_CONF,
    data_dir,
    get_executed_plan,
    settings,
)

FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*?/raw_(\w+)\.parquet", plan, re.DOTALL
    )
    return {table: set(re.findall(r"(\w+)#", columns)) for columns, table in scans}


def test_reports_prune_unused_tables_and_columns(spark):
    with settings(spark, FULL_PLAN_TEXT_CONF):
        retention_scans = get_scanned_columns(
            get_executed_plan(reports.cohort_retention(spark, data_dir("sf0.001")))
        )
        mart_scans = get_scanned_columns(
            get_executed_plan(plans.revenue_mart(spark, data_dir("sf0.001")))
        )
    assert (
        retention_scans.keys() == {"orders", "customers"}
        and "order_approved_at" not in retention_scans["orders"]
    )
    assert mart_scans["reviews"] == {"row_no", "review_id", "order_id", "review_score"}


def test_silver_table_shuffles_once_and_pushes_down_null_filters(spark):
    with settings(spark, FULL_PLAN_TEXT_CONF):
        for query in (
            plans.silver_orders,
            plans.silver_order_items,
            plans.dim_seller,
            plans.dim_geolocation,
        ):
            plan = get_executed_plan(query(spark, data_dir("sf0.001")))
            assert plan.count("Exchange") == 1 and "PushedFilters: [IsNotNull(" in plan


def test_large_sales_join_is_salted_without_broadcast(spark):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(plans.fact_sales(spark, data_dir("sf0.01")))
    assert "Broadcast" not in plan
    assert all(
        re.search(rf"hashpartitioning\({key}#\d+, _salt", plan)
        for key in ("customer_id", "seller_id")
    )


def test_sales_join_planning_profiles_each_table_once(spark):
    sc = spark.sparkContext
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        sc.setJobGroup("planning", "Building the plan of the sales fact")
        plans.fact_sales(spark, data_dir("sf0.01"))
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One count and one sampling job each for orders, products and items, plus one to count the join fan-out per order.
    assert len(sc.statusTracker().getJobIdsForGroup("planning")) == 7
