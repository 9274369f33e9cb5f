"""Tests for the tables written by the smaller jobs. The malformed response bodies are synthetic test data."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import dayofmonth

from quayside.plans.orders.star import DIMENSIONS, load_star
from quayside.plans.retail import mart
from quayside.plans.retail.current_sales import CurrentSales
from quayside.plans.retail.streams import LINE_SCHEMA
from quayside.plans.slots.responses import CALL_SCHEMA, load_sessions
from quayside.plans.titles.cache import ResponseCache
from quayside.plans.titles.sql import MERGED_CACHE_SQL
from quayside.sources.tables import read_table
from tests.support import assert_matches_sql, collect_multiset, table

POLL_TIMESTAMP = datetime(2024, 2, 29, 9)


def test_merge_dump_is_idempotent_and_nulls_do_not_overwrite_values(spark, tmp_path):
    sales = CurrentSales(spark, str(tmp_path))

    def merge_daily_dump(day_of_month, *lines):
        dump_date = date(2024, 3, day_of_month)
        rows = [
            (line_id, "s1", "p1", quantity, vendor_id, None, None, None, dump_date)
            for line_id, quantity, vendor_id in lines
        ]
        sales.merge_dump(table(spark, LINE_SCHEMA, rows), dump_date)

    merge_daily_dump(2, (8, 1, "v1"), (9, 2, None))
    merge_daily_dump(3, (1, 3, None))
    merge_daily_dump(2, (8, 1, "v1"), (9, 2, None))
    assert collect_multiset(
        sales.read(), "quantity_sold", "vendor_id", "landed_rows"
    ) == Counter([(3, "v1", 3)])
    with pytest.raises(ValueError, match="older than the last one merged"):
        merge_daily_dump(1, (5, 7, "v2"))


def test_cache_merge_is_order_independent_and_idempotent(spark, rough_dir, tmp_path):
    calls_df = read_table(spark, rough_dir, "title_calls")
    cache = ResponseCache(spark, str(tmp_path))
    fetch_day = dayofmonth("fetched_at")
    for day_filter in (fetch_day > 20, fetch_day <= 25, fetch_day > 15):
        cache.merge_days(calls_df.filter(day_filter))
    assert_matches_sql(cache.read().toArrow(), MERGED_CACHE_SQL, rough_dir)


def test_sales_mart_is_queryable_by_name(spark, sample_dir):
    mart_df = mart.sales_mart(spark, sample_dir)
    assert (
        spark.sql("SELECT count(DISTINCT sale_id) FROM sales_mart").first()[0]
        == mart_df.count()
    )


def test_orphan_line_items_are_quarantined(spark, rough_dir, tmp_path):
    source_dfs = {
        name: read_table(spark, rough_dir, name)
        for name in ["lineitem", "orders", *DIMENSIONS]
    }
    load_star(
        source_dfs.pop("lineitem"), source_dfs.pop("orders"), source_dfs, str(tmp_path)
    )
    table_status_pairs = set(
        collect_multiset(
            spark.read.parquet(str(tmp_path / "lines"))
            .select("table", "status")
            .distinct()
        )
    )
    assert table_status_pairs == {("facts", "loaded")} | {
        ("quarantine", f"no_{name}") for name in ["order", *DIMENSIONS]
    }
    assert {path.name for path in tmp_path.iterdir()} == {"lines", *DIMENSIONS}


def make_poll_row(call_id, district_id, body):
    return (
        call_id,
        "sessions",
        None,
        None,
        district_id,
        "01-03-24",
        POLL_TIMESTAMP,
        body,
    )


def test_unparseable_responses_are_deduplicated_and_quarantined(spark, tmp_path):
    call_rows = [
        make_poll_row(1, "7", '{"sessions":[{"name":"Hall"}]}'),
        make_poll_row(2, "7", '{"sessions":['),
        make_poll_row(3, "7", None),
    ] * 2
    sessions_df = load_sessions(table(spark, CALL_SCHEMA, call_rows), str(tmp_path))
    assert collect_multiset(sessions_df, "call_id", "name", "session_date") == Counter(
        [(1, "Hall", date(2024, 3, 1))]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "unreadable"))
    assert collect_multiset(quarantined_df, "call_id", "body") == Counter(
        [(2, '{"sessions":['), (3, None)]
    )
