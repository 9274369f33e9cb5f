"""The opportunity dimension definition and its pre-load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators.scd2 import (
    Dimension,
    find_invalid_members,
    find_changed_columns,
    join_current_rows,
)
from quayside.sources.tables import read_table

# Identifies an opportunity across close date changes, unlike the dimension key, which includes the close date.
OPPORTUNITY_KEY = ["sls_oppty_src_oppty_sht_uid", "geo_nm"]
CLOSE_DATE = "oppty_close_cldr_dt"
STATUS = "sls_oppty_stat_nm"
VALUE = "tov_usd_am"

# The extract's key and tracked columns. Tracked column order must match the order used for the stored hashes.
OPPORTUNITIES = Dimension(
    keys=[*OPPORTUNITY_KEY, CLOSE_DATE],
    tracked=[
        "sls_oppty_nm",
        "geo_cd",
        "sls_oppty_dn",
        "sls_oppty_stat_nm",
        "sls_chnl_rte_nm",
        "sls_oppty_fcst_catg_nm",
        "oppty_win_or_loss_fisc_yr_nm",
        "oppty_close_fisc_yr_qtr_dsply_cd",
        "tov_usd_am",
        "sls_oppty_pipeln_xclsn_ind",
        "src_sys_nm",
        "othr_party_site_instnc_id",
        "sls_tty_id",
        "top_prnt_sls_tty_id",
    ],
)


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "oppty_source"), read_table(
        spark, data_dir, "oppty_target"
    )


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extract row and current target row as new, changed, unchanged, undecided or absent."""
    return join_current_rows(
        *_read_source_and_target(spark, data_dir), OPPORTUNITIES
    ).select(
        *OPPORTUNITIES.keys,
        col("new.hash_value").alias("source_hash"),
        col("old.hash_value").alias("target_hash"),
        col("old.version").alias("target_version"),
        "change",
    )


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column-level difference between extract and dimension, and whether the row hash misses it."""
    return find_changed_columns(
        *_read_source_and_target(spark, data_dir), OPPORTUNITIES
    )


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target keys with a null part, invalid flag or hash, broken version sequence or no unique current row."""
    return find_invalid_members(
        read_table(spark, data_dir, "oppty_target"), OPPORTUNITIES
    )
