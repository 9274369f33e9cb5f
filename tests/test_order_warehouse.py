"""Tests for loading branch order files into the warehouse. All invalid lines are synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

from quayside import cli
from quayside.operators.constraints import TableKeys, check_constraints
from quayside.plans.orders import sql, warehouse
from quayside.plans.orders.files import read_branch_files
from quayside.plans.orders.normalised import load_staging_database
from quayside.plans.orders.staging import FIELDS
from quayside.sinks.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    settings,
    stopped_at,
    table,
)

HEADER = ",".join(FIELDS)
JANUARY_CSV_LINES = [
    HEADER,
    'o1,1,2024-01-05, c1 ,"Ames, Bo",Cork,p1,Tea,2,1.50',
    "O1,2,2024-01-05,C1,,Cork,P2,Jam,1,4",
    "O2,1,2024-01-32,C2,Cy,Bray,P1,Tea,1,1.50",
]
FEBRUARY_CSV_LINES = [
    HEADER,
    'O1,1,2024-01-05,C1,"Ames, Bo",Cork,P1,Tea,5,1.50',
    "O3,1,2024-02-01,C1,,Sligo,P1,Tea,1,1.75",
    "O4,1,2024-02-02,C0,Di,Bray,P0,Oil,1,9",
]


def test_later_files_upsert_rows_and_preserve_surrogate_keys(spark, tmp_path):
    input_dir = tmp_path / "files"
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir.mkdir()
    orders = warehouse.OrderWarehouse(spark, warehouse_dir)

    def load_file(file_name, lines):
        (input_dir / file_name).write_text("\n".join(lines))
        cli.main(["load-orders", str(input_dir), warehouse_dir])
        return [
            collect_multiset(target.read())
            for target in (orders.customers.table, orders.products.table, orders.facts)
        ]

    january_customers, *_ = load_file("orders_01.csv", JANUARY_CSV_LINES)
    snapshots = load_file("orders_02.csv", FEBRUARY_CSV_LINES)
    assert load_file("orders_02.csv", FEBRUARY_CSV_LINES) == snapshots
    assert {row[:2] for row in january_customers} < {row[:2] for row in snapshots[0]}
    assert collect_multiset(orders.quarantine.read(), "reason") == Counter(
        {("header",): 2, ("bad_date",): 1}
    )

    star_df = orders.facts.read().select(
        "order_no", "amount", "customer_key", "product_key"
    )
    star_df = star_df.join(orders.customers.table.read(), "customer_key").join(
        orders.products.table.read(), "product_key"
    )
    assert sorted(
        collect_multiset(
            star_df, "order_no", "category", "amount", "customer_name", "city"
        ).elements()
    ) == [
        ("O1", "Jam", Decimal("4.00"), "Ames, Bo", "Sligo"),
        ("O1", "Tea", Decimal("7.50"), "Ames, Bo", "Sligo"),
        ("O3", "Tea", Decimal("1.75"), "Ames, Bo", "Sligo"),
        ("O4", "Oil", Decimal("9.00"), "Di", "Bray"),
    ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_id}" for line_id in range(300)]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a b.csv").write_text("\n".join(lines[:200]))
    (tmp_path / "files/c.csv").write_text("\r\n".join(lines[200:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_branch_files(
            spark,
            str(tmp_path / "files"),
            VersionedTable(spark, str(tmp_path / "register")),
        )
    assert collect_multiset(lines_df, "line_id", "line") == Counter(enumerate(lines))


def test_modified_file_is_ordered_after_previously_ingested_files(spark, tmp_path):
    registry = VersionedTable(spark, str(tmp_path / "register"))
    for lines in (["north 1", "south 1"], ["north 2", "south 1"]):
        for line in lines:
            (tmp_path / line[:5]).mkdir(exist_ok=True)
            (tmp_path / line[:5] / "orders.csv").write_text(line)
        lines_df = read_branch_files(spark, f"{tmp_path}/*/orders.csv", registry)
    assert collect_multiset(lines_df, "line_id", "line") == Counter(
        [(1, "south 1"), (2, "north 2")]
    )


def test_reverted_or_reordered_file_is_ingested_as_new(spark, tmp_path):
    registry = VersionedTable(spark, str(tmp_path / "register"))
    file_path = tmp_path / "orders.csv"
    for first_id, lines in [(0, "ab"), (2, "ac"), (4, "ab"), (4, "ab"), (6, "ba")]:
        file_path.write_text("\n".join(lines))
        lines_df = read_branch_files(spark, str(file_path), registry)
        assert collect_multiset(lines_df, "line_id", "line") == Counter(
            enumerate(lines, first_id)
        )


def test_load_rewrites_only_affected_dimension_rows_even_after_interruption(
    spark, tmp_path
):
    orders = warehouse.OrderWarehouse(spark, str(tmp_path))
    schema = "line_id long, file_name string, line string"
    orders.load(
        table(
            spark,
            schema,
            [
                (line_id, "first", line)
                for line_id, line in enumerate(JANUARY_CSV_LINES + FEBRUARY_CSV_LINES)
            ],
        )
    )
    correction_df = table(
        spark, schema, [(20, "second", "O4,1,2024-02-02,C9,Ed,Naas,P0,Oil,1,8")]
    )
    with stopped_at(orders.facts, "add"):
        orders.load(correction_df)
    orders.load(correction_df)

    customers = orders.customers.table
    assert collect_multiset(customers.read(), "customer_no", "order_count") == Counter(
        [("C0", None), ("C1", 2), ("C9", 1)]
    )
    assert set(
        collect_multiset(customers.lifetimes().filter("since > 0"), "customer_no")
    ) == {("C0",), ("C9",)}
    assert set(
        collect_multiset(
            orders.products.table.lifetimes().filter("since > 0"),
            "product_no",
            "unit_price",
        )
    ) == {("P0", 8)}


@pytest.mark.parametrize(
    ("job", "key", "attributes"),
    [
        (warehouse.customer_dimension, "customer_key", sql.CUSTOMER_ATTRIBUTES_SQL),
        (warehouse.product_dimension, "product_key", sql.PRODUCT_ATTRIBUTES_SQL),
    ],
    ids=["customers", "products"],
)
def test_dimensions_match_reference_sql_and_have_unique_keys(
    spark, rough_dir, job, key, attributes
):
    dimension = job(spark, rough_dir).toArrow()
    assert_matches_sql(dimension.drop_columns(key), attributes, rough_dir)
    assert len(dimension[key].drop_null().unique()) == dimension.num_rows


def test_normalised_tables_join_back_to_current_order_lines(spark, tmp_path):
    lines = [
        (line_id, "orders.csv", line)
        for line_id, line in enumerate(JANUARY_CSV_LINES + FEBRUARY_CSV_LINES)
    ]
    report_df = load_staging_database(
        table(spark, "line_id int, file_name string, line string", lines), str(tmp_path)
    )
    assert collect_multiset(report_df.filter("violating_rows > 0")) == Counter(
        [("customers", "one city per customer_no", 2, 1)]
    )

    joined_df = spark.read.parquet(str(tmp_path / "order_lines"))
    for table_name, join_key in {
        "orders": "order_no",
        "customers": "customer_no",
        "products": "product_no",
    }.items():
        joined_df = joined_df.join(
            spark.read.parquet(str(tmp_path / table_name)), join_key
        )
    assert sorted(
        collect_multiset(
            joined_df, "order_no", "line_no", "customer_name", "category", "quantity"
        ).elements()
    ) == [
        ("O1", 1, "Ames, Bo", "Tea", 5),
        ("O1", 2, "Ames, Bo", "Jam", 1),
        ("O3", 1, "Ames, Bo", "Tea", 1),
        ("O4", 1, "Di", "Oil", 1),
    ]


def test_check_constraints_detects_duplicate_null_and_orphan_keys(spark):
    tables = {
        "parents": table(spark, "parent int", [(1,), (2,), (2,), (None,)]),
        "children": table(spark, "child int, parent int", [(1, 2), (2, 9), (3, None)]),
    }
    report_df = check_constraints(
        tables,
        {
            "parents": TableKeys(["parent"]),
            "children": TableKeys(["child"], ["parents"]),
        },
    )
    assert sorted(collect_multiset(report_df)) == [
        ("children", "foreign key (parent) to parents", 3, 1),
        ("children", "primary key (child)", 3, 0),
        ("parents", "primary key (parent)", 4, 3),
    ]
