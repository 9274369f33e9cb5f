"""Numeric surrogate keys that are permanently assigned to business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, zeroifnull

from quayside.operators.joins import anti_join


def generate_surrogate_keys(
    df: DataFrame,
    existing_keys: DataFrame | None,
    business_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Generate a surrogate key, greater than all existing ones, for each new business key in `df`.

    Each task numbers its own rows, so keys have gaps and no task sees them all. The values are
    non-deterministic until persisted: write the result and read it back before using it.
    """
    new_business_keys = df.select(business_key).distinct()
    next_id = lit(1)
    if existing_keys is not None:
        new_business_keys = anti_join(new_business_keys, existing_keys, [business_key])
        next_id = existing_keys.agg(zeroifnull(F.max(surrogate_key)) + 1).scalar()
    return new_business_keys.withColumn(
        surrogate_key, monotonically_increasing_id() + next_id
    )
