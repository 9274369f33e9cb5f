"""Parse, clean, validate and deduplicate raw order lines.

Each raw line has a `line_id` (its position in the feed), a source `file_name` and the `line` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    max_by,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from quayside.functions.columns import all_not_null
from quayside.functions.text import ISO_DATE, clean, parse_as
from quayside.operators.joins import lookup_join
from quayside.operators.validation import first_failed_rule
from quayside.sources.delimited import DelimitedFormat, with_fields
from quayside.sources.scratch import materialize, new_scratch_path
from quayside.sources.tables import read_text_table, write_table

ORDER_SCHEMA = (
    "order_no StringType,line_no IntegerType,order_date TimestampType,customer_no StringType,"
    "customer_name StringType,city StringType,product_no StringType,category StringType,"
    "quantity IntegerType,unit_price DoubleType"
)
FIELDS = [field_spec.split()[0] for field_spec in ORDER_SCHEMA.split(",")]
CODE_COLUMNS = ["order_no", "customer_no", "product_no"]
ORDER_LINE_KEY = ["order_no", "line_no"]

MONEY_TOTAL_TYPE = "decimal(38,2)"


def stage(lines: DataFrame) -> DataFrame:
    """Parse raw lines into cleaned, typed fields, adding `amount` and a rejection `reason` (null if valid)."""
    cleaned = with_fields(lines, FIELDS, ",").withColumns(
        {name: clean(name) for name in FIELDS}
    )
    typed = cleaned.withColumns(
        {
            **{name: upper(name) for name in CODE_COLUMNS},
            "line_no": parse_as("line_no", r"\d{1,9}", "int"),
            "order_date": parse_as("order_date", ISO_DATE, "date"),
            "quantity": parse_as("quantity", r"\d{1,9}", "int"),
            "unit_price": parse_as("unit_price", r"\d{1,9}(\.\d\d?)?", "decimal(18,2)"),
        }
    )
    reason = first_failed_rule(
        {
            "blank": trim("line") != "",
            "header": col("line") != ",".join(FIELDS),
            "field_count": col("field_count") == len(FIELDS),
            "missing_code": all_not_null(CODE_COLUMNS),
            "bad_line_no": col("line_no") > 0,
            "bad_date": isnotnull("order_date"),
            "bad_quantity": col("quantity") > 0,
            "bad_price": isnotnull("unit_price"),
        }
    )
    amount = (col("quantity") * col("unit_price")).cast("decimal(28,2)")
    # The explode blocks predicate pushdown, which would inline all the parsing into every filter on `reason`.
    return typed.select(
        *lines.columns,
        *FIELDS,
        amount.alias("amount"),
        explode(array(reason)).alias("reason"),
    )


def get_valid_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines that passed validation, without their raw text."""
    return staged.filter(isnull("reason")).select(
        *FIELDS, "amount", "line_id", "file_name"
    )


def get_rejected_lines(staged: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its first failed rule."""
    return staged.filter(isnotnull("reason")).select(
        "line_id", "file_name", "line", "reason"
    )


def winners(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by `ORDER_LINE_KEY`, keeping the record with the highest `line_id`."""
    values = struct(*lines.drop(*ORDER_LINE_KEY).columns)
    latest = lines.groupBy(ORDER_LINE_KEY).agg(max_by(values, "line_id").alias("last"))
    return latest.select(*ORDER_LINE_KEY, "last.*").select(lines.columns)


def read_deduplicated_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read valid, deduplicated order lines from `data_dir`, selecting the key, `line_id` and the given columns."""
    lines = get_valid_lines(stage(read_text_table(spark, data_dir, "order_file_lines")))
    return winners(lines.select(*ORDER_LINE_KEY, "line_id", *columns))


def read_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order files with `ORDER_SCHEMA`, setting malformed fields to null instead of dropping the row."""
    order_format = DelimitedFormat(ORDER_SCHEMA, delimiter=",", header=True)
    return order_format.parse_lines(
        read_text_table(spark, data_dir, "order_file_lines")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that fail validation to a quarantine table, and return it."""
    staged = stage(read_text_table(spark, data_dir, "order_file_lines"))
    return write_table(
        get_rejected_lines(staged), new_scratch_path(spark, "quarantine")
    )


def superseded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines dropped by deduplication, marked `repeat` if they match the latest record, else `corrected`."""
    lines = materialize(
        get_valid_lines(stage(read_text_table(spark, data_dir, "order_file_lines")))
    )
    values = struct(*FIELDS)
    latest_records = (
        lines.groupBy(ORDER_LINE_KEY)
        .agg(
            F.max("line_id").alias("kept_line_id"),
            max_by(values, "line_id").alias("kept"),
            count("*").alias("sent"),
        )
        .filter(col("sent") > 1)
    )
    duplicate_type = when(values == col("kept"), "repeat").otherwise("corrected")
    return (
        lookup_join(lines, latest_records, ORDER_LINE_KEY, "inner")
        .filter(col("line_id") != col("kept_line_id"))
        .select(
            "line_id",
            "file_name",
            *ORDER_LINE_KEY,
            "kept_line_id",
            duplicate_type.alias("kind"),
        )
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's total, rejected, superseded and loaded line counts, along with the amount loaded."""
    staged = stage(read_text_table(spark, data_dir, "order_file_lines"))
    lines = materialize(
        staged.select(*ORDER_LINE_KEY, "line_id", "file_name", "amount", "reason")
    )
    source_counts = lines.groupBy("file_name").agg(
        count("*").alias("total_lines"), count("reason").alias("rejected_lines")
    )
    loaded_totals = (
        winners(lines.filter(isnull("reason")))
        .groupBy("file_name")
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    loaded_count = zeroifnull("lines")
    return source_counts.join(loaded_totals, "file_name", "left").select(
        *source_counts.columns,
        (col("total_lines") - col("rejected_lines") - loaded_count).alias(
            "superseded_lines"
        ),
        loaded_count.alias("loaded_lines"),
        zeroifnull("amount").cast(MONEY_TOTAL_TYPE).alias("loaded_amount"),
    )
