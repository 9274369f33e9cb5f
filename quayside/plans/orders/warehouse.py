"""The order warehouse: staging, quarantine, customer and product dimensions, and order-line facts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from quayside.functions.aggregates import last_non_null
from quayside.functions.columns import is_true
from quayside.functions.partitions import id_block
from quayside.operators.joins import semi_join, anti_join, lookup_join
from quayside.operators.surrogate_keys import generate_surrogate_keys
from quayside.plans.orders.files import (
    FEED_FORMAT,
    read_branch_files,
    read_numbered_feed,
)
from quayside.plans.orders.staging import (
    FIELDS,
    ORDER_LINE_KEY,
    get_valid_lines,
    get_rejected_lines,
    stage,
    read_deduplicated_lines,
    winners,
)
from quayside.session import run_concurrently
from quayside.sinks.versioned import VersionedTable
from quayside.sources.folders import join_path
from quayside.sources.scratch import (
    cached,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from quayside.sources.tables import read_text_table


def describe_customers(facts: DataFrame) -> DataFrame:
    """Aggregate the latest non-null name and city, first and last order dates, and order count per `customer_no`."""
    return facts.groupBy("customer_no").agg(
        *(
            last_non_null(name, "order_date", "line_id").alias(name)
            for name in ("customer_name", "city")
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_no").alias("order_count"),
    )


def describe_products(facts: DataFrame) -> DataFrame:
    """Return the latest non-null category and price per `product_no`."""
    return facts.groupBy("product_no").agg(
        *(
            last_non_null(name, "order_date", "line_id").alias(name)
            for name in ("category", "unit_price")
        )
    )


class KeyedDimension:
    """A dimension table with a registry of all surrogate keys ever assigned."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        natural_key: str,
        key: str,
        build_attributes: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.code = natural_key
        self.key = key
        self._describe = build_attributes
        self.register = VersionedTable(spark, join_path(base_path, "keys"))
        self.table = VersionedTable(
            spark, join_path(base_path, "members"), key=[natural_key]
        )

    def admit(self, df: DataFrame) -> None:
        """Assign surrogate keys to the new natural keys in `df`."""
        existing_keys = self.register.read() if self.register.exists() else None
        self.register.add(
            generate_surrogate_keys(df, existing_keys, self.code, self.key)
        )

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add each row's surrogate key by looking up its natural key in the registry."""
        return lookup_join(df, self.register.read(), [self.code])

    def publish(self, facts: DataFrame, natural_keys: DataFrame | None = None) -> None:
        """Upsert dimension members from `facts`, which must contain all of their order lines.

        Members in `natural_keys` that have no facts are retained with null attributes.
        """
        members = self._describe(facts)
        if natural_keys is not None:
            members = lookup_join(natural_keys, members, [self.code])
        self.table.add(
            self.with_key(members).select(
                self.code, self.key, *members.drop(self.code).columns
            )
        )

    def follow(self, existing_facts: DataFrame, new_lines: DataFrame) -> None:
        """Upsert only the members referenced by `new_lines` or by the `old` lines they replace."""
        affected_keys = materialize(
            new_lines.select(self.code)
            .union(new_lines.select(f"old.{self.code}").dropna())
            .distinct()
        )
        retained_lines = anti_join(
            semi_join(existing_facts, affected_keys, [self.code]),
            new_lines,
            ORDER_LINE_KEY,
        )
        self.publish(
            retained_lines.unionByName(new_lines.drop("old"), allowMissingColumns=True),
            affected_keys,
        )


class OrderWarehouse:
    """The warehouse tables under one base path. Loads are incremental, and each step is idempotent."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.files = VersionedTable(spark, join_path(base_path, "files"))
        self.staging = VersionedTable(spark, join_path(base_path, "staging"))
        self.quarantine = VersionedTable(
            spark, join_path(base_path, "quarantine"), key=["line_id"]
        )
        self.facts = VersionedTable(
            spark,
            join_path(base_path, "order_lines"),
            key=ORDER_LINE_KEY,
            partition_by=id_block("order_no"),
        )
        self.customers = KeyedDimension(
            spark,
            join_path(base_path, "customers"),
            "customer_no",
            "customer_key",
            describe_customers,
        )
        self.products = KeyedDimension(
            spark,
            join_path(base_path, "products"),
            "product_no",
            "product_key",
            describe_products,
        )

    @scratch_scope()
    def load_files(self, path: str) -> None:
        """Load branch CSV files from a folder or glob. Later files take precedence over earlier ones."""
        self.load(read_branch_files(self.spark, path, self.files))

    @scratch_scope()
    def load(self, raw_lines: DataFrame) -> None:
        """Load raw order lines. Reloading the same lines or retrying an interrupted load is idempotent."""
        self.staging.overwrite(stage(raw_lines))
        staged_lines = self.staging.read()
        valid_lines = get_valid_lines(staged_lines)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(get_rejected_lines(staged_lines)),
            lambda: self.customers.admit(valid_lines),
            lambda: self.products.admit(valid_lines),
        )
        dimensions = (self.customers, self.products)
        if self.facts.exists():
            new_lines = materialize(self._superseding(valid_lines))
            update_tasks = [
                partial(dimension.follow, self.facts.read(), new_lines)
                for dimension in dimensions
            ]
        else:
            new_lines = cached(winners(valid_lines))
            update_tasks = [
                partial(dimension.publish, new_lines) for dimension in dimensions
            ]
        # Write the facts last so that a retried load can still find the lines it replaces.
        run_concurrently(self.spark, *update_tasks)
        self.facts.add(
            self.products.with_key(self.customers.with_key(new_lines.drop("old")))
        )

    def _superseding(self, valid_lines: DataFrame) -> DataFrame:
        """Return lines that are new or supersede a stored line, with the replaced line's id and natural keys in `old`."""
        old_values = struct("line_id", "customer_no", "product_no").alias("old")
        existing_lines = self.facts.rows_for(valid_lines.select(ORDER_LINE_KEY)).select(
            *ORDER_LINE_KEY, old_values
        )
        return lookup_join(winners(valid_lines), existing_lines, ORDER_LINE_KEY).filter(
            ~is_true(col("old.line_id") >= col("line_id"))
        )


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed from CSV files into a new warehouse, and return its facts."""
    feed_path = new_scratch_path(spark, "order-feed")
    FEED_FORMAT.write(read_text_table(spark, data_dir, "order_file_lines"), feed_path)
    warehouse = OrderWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(read_numbered_feed(spark, feed_path))
    return warehouse.facts.read().select(*FIELDS, "amount", "line_id")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store only the customer dimension, with surrogate keys and the latest non-null attributes."""
    facts = materialize(
        read_deduplicated_lines(
            spark, data_dir, "order_date", "customer_no", "customer_name", "city"
        )
    )
    customers = OrderWarehouse(spark, new_scratch_path(spark, "warehouse")).customers
    customers.admit(facts)
    customers.publish(facts)
    return customers.table.read()


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store only the product dimension, with surrogate keys and the latest category and price."""
    facts = materialize(
        read_deduplicated_lines(
            spark, data_dir, "order_date", "product_no", "category", "unit_price"
        )
    )
    products = OrderWarehouse(spark, new_scratch_path(spark, "warehouse")).products
    products.admit(facts)
    products.publish(facts)
    return products.table.read()
