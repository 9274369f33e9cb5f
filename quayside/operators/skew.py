"""Hot key detection and salting for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, spark_partition_id

from quayside.session import get_shuffle_partitions

# Keys at or below this row count are not worth splitting, regardless of their share of the data.
HOT_KEY_CONFIG_KEY = "spark.quayside.hotKeyMinRows"
HOT_KEY_MIN_ROWS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    There are fewer such keys than shuffle partitions, so the result is safe to broadcast. Each row
    includes `_shares`, the number of average partitions the key would fill, and any `extra_aggs`.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    largest_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"), *extra_aggs)
        .filter(
            col("_rows")
            > int(spark.conf.get(HOT_KEY_CONFIG_KEY, str(HOT_KEY_MIN_ROWS)))
        )
        .orderBy(desc("_rows"))
        .limit(num_partitions)
    )
    candidates = largest_keys.toArrow()
    avg_partition_rows = df.count() / num_partitions if candidates.num_rows else 0
    num_hot_keys = sum(
        row_count > avg_partition_rows for row_count in candidates["_rows"].to_pylist()
    )
    if not num_hot_keys:
        return None
    hot_keys = spark.createDataFrame(candidates[:num_hot_keys], largest_keys.schema)
    return hot_keys.withColumn(
        "_shares", ceil(col("_rows") / avg_partition_rows).cast("int")
    ).drop("_rows")


def deterministic_salt(columns: Sequence[str]) -> Column:
    """Return a salt that is stable across task retries and spreads identical rows by their input partition."""
    return F.hash(spark_partition_id(), *columns)
