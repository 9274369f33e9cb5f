"""Input and output paths, file formats and schemas for the daily batch."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from quayside.operators.hold import HoldRule
from quayside.sources.delimited import DelimitedFormat
from quayside.sources.folders import join_path, list_names

# Schemas for the point-of-sale (POS) dump, the three master data files and the report.
SALE_SCHEMA = (
    "sale_id StringType,product_id StringType,quantity_sold IntegerType,vendor_id StringType,"
    "sale_date TimestampType,sale_amount DoubleType,sale_currency StringType"
)
PRODUCT_SCHEMA = (
    "product_id StringType,product_name StringType,product_price DoubleType,"
    "product_price_currency StringType,product_updated_date TimestampType"
)
RATE_SCHEMA = "currency_type StringType,currency_symbol StringType,exchange_value DoubleType,exchange_date TimestampType"
VENDOR_SCHEMA = (
    "vendor_id StringType,vendor_name StringType,vendor_add_street StringType,vendor_add_city StringType,"
    "vendor_add_state StringType,vendor_add_country StringType,vendor_add_zip IntegerType,"
    "vendor_updated_date TimestampType"
)
REPORT_SCHEMA = (
    "sale_id StringType,product_id StringType,product_name StringType,vendor_id StringType,"
    "vendor_name StringType,vendor_add_city StringType,vendor_add_state StringType,"
    "vendor_add_country StringType,quantity_sold IntegerType,sale_amount_currency DoubleType,"
    "sale_currency StringType,sale_amount_usd DoubleType,sale_date TimestampType"
)

SALE_VALUES = [
    "product_id",
    "quantity_sold",
    "vendor_id",
    "sale_date",
    "sale_amount",
    "sale_currency",
]
SALE_COLUMNS = ["sale_id", *SALE_VALUES]

# Columns required to report a sale, mapped to the hold reasons that downstream consumers expect.
SALE_HOLD = HoldRule(
    "sale_id", {"quantity_sold": "Qty sold is null", "vendor_id": "Vendor_ID is null"}
)

FOLDER_DATE_FORMAT = "%d%m%Y"
FILE_KINDS = ("sales", "products", "rates", "vendors")


@dataclass(frozen=True)
class DailyFolders:
    """Daily folders under `parent`, each named `stem` followed by the date as ddMMyyyy."""

    parent: str
    stem: str

    def of(self, day: date) -> str:
        """Return the folder path for the given date."""
        return join_path(self.parent, self.stem + day.strftime(FOLDER_DATE_FORMAT))

    def days(self, spark: SparkSession) -> list[date]:
        """List the folder dates in ascending order, including those of partially written folders."""
        matches = (
            re.fullmatch(rf"{self.stem}(\d{{8}})", name)
            for name in list_names(spark, self.parent)
        )
        return sorted(
            datetime.strptime(match[1], FOLDER_DATE_FORMAT).date()
            for match in matches
            if match
        )


@dataclass(frozen=True)
class RetailLayout:
    """Configuration for the daily batch.

    multiline             `FILE_KINDS` (or true for all) whose fields may contain newlines, making them unsplittable
    lossless_hold         retain held sales even when a dump contains a null sale ID
    keep_landed_amounts   compute a sale's amount only when it is missing from the POS feed
    compress_outputs      gzip the Valid, Hold and Final output files
    """

    input_folder: str
    output_folder: str
    sale_schema: str = SALE_SCHEMA
    product_schema: str = PRODUCT_SCHEMA
    rate_schema: str = RATE_SCHEMA
    vendor_schema: str = VENDOR_SCHEMA
    multiline: bool | Sequence[str] = False
    lossless_hold: bool = False
    keep_landed_amounts: bool = False
    compress_outputs: bool = False

    @classmethod
    def from_toml(cls, path: str) -> RetailLayout:
        """Load the configuration from a TOML file whose keys match this class's fields."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    @property
    def dumps(self) -> DailyFolders:
        return DailyFolders(join_path(self.input_folder, "Sales_Landing"), "SalesDump_")

    @property
    def valid(self) -> DailyFolders:
        return DailyFolders(join_path(self.output_folder, "Valid"), "ValidData_")

    @property
    def hold(self) -> DailyFolders:
        return DailyFolders(join_path(self.output_folder, "Hold"), "HoldData_")

    @property
    def reports(self) -> DailyFolders:
        """Daily report history in Parquet, since `final` retains only the latest report."""
        return DailyFolders(join_path(self.output_folder, "Reports"), "Report_")

    @property
    def final(self) -> str:
        return join_path(self.output_folder, "Final")

    @cached_property
    def dump_format(self) -> DelimitedFormat:
        return self._format(self.sale_schema, "sales")

    @cached_property
    def valid_format(self) -> DelimitedFormat:
        return self._output_format(self.sale_schema, "sales")

    @cached_property
    def hold_format(self) -> DelimitedFormat:
        return self._output_format(
            f"{self.sale_schema},hold_reason StringType", "sales"
        )

    @cached_property
    def final_format(self) -> DelimitedFormat:
        return self._output_format(REPORT_SCHEMA, *FILE_KINDS)

    @cached_property
    def master_files(self) -> dict[str, tuple[str, DelimitedFormat]]:
        """The folder path and file format of each master dataset: products, rates and vendors."""
        formats = {
            "products": (
                "Products",
                self._format(self.product_schema, "products", header=True),
            ),
            "rates": ("USD_Rates", self._format(self.rate_schema, "rates")),
            "vendors": ("Vendors", self._format(self.vendor_schema, "vendors")),
        }
        return {
            name: (join_path(self.input_folder, folder), fmt)
            for name, (folder, fmt) in formats.items()
        }

    def _format(
        self, schema: str, *kinds: str, header: bool = False
    ) -> DelimitedFormat:
        multiline_kinds = FILE_KINDS if self.multiline is True else self.multiline or ()
        return DelimitedFormat(
            schema,
            header=header,
            multiline=any(kind in multiline_kinds for kind in kinds),
        )

    def _output_format(self, schema: str, *kinds: str) -> DelimitedFormat:
        return replace(
            self._format(schema, *kinds, header=True), compressed=self.compress_outputs
        )
