"""A landing zone for feed deliveries, with batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.folders import join_path, publish

# Preserve microseconds; the JSON writer defaults to millisecond precision.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class LandingZone:
    """A directory of `parquet` or line-delimited `json` deliveries with an explicit schema."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    file_format: str = "parquet"

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to the landing zone as one atomic delivery."""
        self.release(self.upload(df))

    def upload(self, df: DataFrame) -> str:
        """Stage a delivery in a directory hidden from readers and return its ID."""
        delivery_id = uuid4().hex
        df.write.format(self.file_format).options(**WRITE_OPTIONS).save(
            join_path(self.folder, f"_{delivery_id}")
        )
        return delivery_id

    def release(self, delivery_id: str) -> None:
        """Publish a staged delivery, making it visible to readers."""
        publish(
            self.spark,
            join_path(self.folder, f"_{delivery_id}"),
            join_path(self.folder, delivery_id),
        )

    def read(self) -> DataFrame:
        """Read all published deliveries as a batch."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Read deliveries as a stream. Each micro-batch contains one or more complete deliveries."""
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        return reader.load(
            self.folder, self.file_format, self.schema, recursiveFileLookup=True
        )
