"""Tests that report query plans prune columns, push down filters and parse each response body once."""

import re

import pytest

from quayside.plans.opportunities.dimension import change_preview
from quayside.plans.retail import holds, mart, summaries
from quayside.plans.titles.ratings import title_ratings
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda job: get_physical_plan(job(spark, sample_dir))


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("job", "table_name", "columns"),
    [
        (summaries.amount_quantiles, "sales_landing", {"sale_amount", "sale_currency"}),
        (
            holds.hold_aging,
            "sales_landing",
            {"sale_id", "quantity_sold", "vendor_id", "dump_date"},
        ),
        (title_ratings, "title_calls", {"call_id", "endpoint", "title", "body"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, job, table_name, columns):
    schemas = (
        scan.partition("ReadSchema: ")[2]
        for scan in find_file_scans(plan_of(job), table_name)
    )
    assert {
        name for schema in schemas for name in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    ("job", "table_name", "condition"),
    [
        (change_preview, "oppty_target", "EqualTo(flag,N)"),
        (title_ratings, "title_calls", "EqualTo(endpoint,details)"),
        (mart.vendor_trend, "sales_landing", "IsNotNull(sale_id)"),
    ],
)
def test_table_is_scanned_once_with_predicate_pushdown(
    plan_of, job, table_name, condition
):
    (scan,) = find_file_scans(plan_of(job), table_name)
    assert condition in scan


def test_response_body_is_parsed_once(plan_of):
    assert plan_of(title_ratings).count("from_json(StructField(document") == 1
