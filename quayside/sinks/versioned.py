"""A versioned Parquet table with atomic, labelled commits.

Plain Parquet directories support neither merges nor atomic overwrites. Each commit here writes only
the changed rows to its own directory, then writes a metadata file that makes them visible:

    rows/commit_no=7/attempt=.../part-*.parquet
    commits/0000000007.2024-03-04

A failure before the metadata write leaves the table unchanged, and a commit with an existing label
is skipped, so labelled writes are idempotent. Data files are immutable, so every earlier version
remains readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    get,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.columns import is_true
from quayside.operators.joins import null_safe_join
from quayside.sources.folders import (
    join_path,
    list_names,
    read_metadata_file,
    write_note,
)
from quayside.sources.scratch import (
    materialize,
    scratch_scope,
    materialize_unless_small,
)
from quayside.sources.tables import TableStore

log = logging.getLogger(__name__)

# Every 16th commit compacts the previous 15, every 256th the previous 255, and so on. This keeps
# write amplification and the directories scanned per read logarithmic in the number of commits.
COMPACTION_FAN_IN = 16


class _CommitMetadata(NamedTuple):
    """Metadata for a commit whose `folder` covers all commits from `since` through itself."""

    folder: str
    since: int
    schema: dict


@dataclass(eq=False)
class VersionedTable(TableStore):
    """A `TableStore` with upserts and versions numbered from 0.

    With a `key`, new rows replace all earlier rows with the same key, using null-safe equality. Without one,
    rows are appended. With an `is_open` condition, only open rows are replaced, and only by closed ones.
    `partition_by` is an expression over key columns that enables partition pruning for lookups.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    is_open: Column | None = None
    partition_by: Column | None = None

    def __post_init__(self) -> None:
        is_open, partition_expr, self.key = (
            self.is_open,
            self.partition_by,
            list(self.key),
        )
        self._part = (
            None
            if partition_expr is None
            else coalesce(partition_expr.cast("string"), lit("none"))
        )
        self._replaceable, self._replacing = (
            (lit(True), lit(True)) if is_open is None else (is_open, ~is_open)
        )
        self._rows_folder, self._notes_folder = join_path(self.path, "rows"), join_path(
            self.path, "commits"
        )
        self._notes: dict[str, _CommitMetadata] = {}

    def labels(self) -> list[str]:
        """Return each version's label, oldest first, with an empty string for unlabelled commits."""
        return [unquote(name.partition(".")[2]) for name in self._commits()]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`."""
        layers = self._layers_of(version)
        return self._resolved(self._scan(layers), list(layers))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, whose columns must be a subset of the table key if there is one."""
        layers = self._layers_of(None)
        keys = materialize_unless_small(keys.distinct())
        matched = null_safe_join(
            self._scan(layers, keys), keys, keys.columns, "left_semi"
        )
        return self._resolved(
            materialize(matched) if self.key and len(layers) > 1 else matched,
            list(layers),
        )

    def lifetimes(self) -> DataFrame:
        """Return every row ever stored with its version range, from `since` (inclusive) to `until` (exclusive)."""
        commits = self._commits()
        end_versions = {
            number: last + 1
            for last in range(len(commits))
            for number in self._layers(commits, 0, last)
        }
        row_versions = self._scan(
            {number: self._notes[commits[number]] for number in end_versions}
        )
        until = get(
            lit([end_versions[number] for number in sorted(end_versions)]), "commit_no"
        )
        if self.key:
            changes = (
                row_versions.filter(self._replacing)
                .groupBy(self.key)
                .agg(collect_set("commit_no").alias("_at"))
            )
            row_versions = null_safe_join(row_versions, changes, self.key, "left")
            replaced_at = array_min(
                F.filter("_at", lambda number: number > col("commit_no"))
            )
            until = least(until, when(self._replaceable, replaced_at))
        return (
            row_versions.withColumn("until", until)
            .withColumnRenamed("commit_no", "since")
            .drop("_at")
        )

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Replace the table contents with `df`, which may be derived from the table itself."""
        if not self._has(label):
            self._commit(df, len(self._commits()), 0, label)

    @scratch_scope()
    def add(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df` if the table has a key; otherwise append it."""
        if self._has(label):
            return
        commits = self._commits()
        number = since = len(commits)
        layers_to_compact = self._layers(
            commits, number + 1 - _compaction_span(number), number - 1
        )
        if layers_to_compact:
            since = layers_to_compact[min(layers_to_compact)].since
            # Materialize first: resolving upserts reads the input twice, which is unsafe for a stateful micro-batch.
            row_versions = self._scan(layers_to_compact).unionByName(
                materialize(df).withColumn("commit_no", lit(number))
            )
            df = self._resolved(row_versions, [*layers_to_compact, number])
        self._commit(df, number, since, label)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Union `updates` with the existing rows for their keys, apply `combine` and upsert the result.

        `updates` is read more than once, so it should be materialized or cheap to recompute.
        """
        if self._has(label):
            return
        if self.exists():
            updates = updates.unionByName(
                self.rows_for(updates.select(self.key)).select(updates.columns)
            )
        self.add(combine(updates), label)

    def _has(self, label: str) -> bool:
        return bool(label) and label in self.labels()

    def _commits(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self._notes_folder)
            if name[0].isdigit()
        ]

    def _commit(self, df: DataFrame, number: int, since: int, label: str) -> None:
        metadata = _CommitMetadata(
            f"commit_no={number}/attempt=a{uuid4().hex}", since, df.schema.jsonValue()
        )
        writer = df.write
        if self._part is not None:
            writer = (
                df.withColumn("part", self._part)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.parquet(join_path(self._rows_folder, metadata.folder))
        if len(self._commits()) != number:
            raise RuntimeError(
                f"Another writer committed to {self.path} in the meantime"
            )
        name = f"{number:010d}.{quote(label, safe='')}"
        write_note(self.spark, self._notes_folder, name, json.dumps(metadata._asdict()))
        log.info("Committed version %d of %s %s", number, self.path, label)

    def _layers_of(self, version: int | None) -> dict[int, _CommitMetadata]:
        commits = self._commits()
        last = len(commits) - 1 if version is None else version
        if not 0 <= last < len(commits):
            raise LookupError(f"{self.path} has no version {max(last, 0)}")
        return self._layers(commits, 0, last)

    def _layers(
        self, commits: list[str], first: int, last: int
    ) -> dict[int, _CommitMetadata]:
        """Return metadata, keyed by commit number, for the fewest commits covering `first` through `last`."""
        layers = {}
        while last >= first:
            name = commits[last]
            if name not in self._notes:
                self._notes[name] = _CommitMetadata(
                    **json.loads(
                        read_metadata_file(self.spark, self._notes_folder, name)
                    )
                )
            layers[last], last = self._notes[name], self._notes[name].since - 1
        return layers

    def _scan(
        self, layers: dict[int, _CommitMetadata], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(layers[max(layers)].schema)
            .add("commit_no", "integer")
            .add("part", "string")
        )
        paths = [
            join_path(self._rows_folder, metadata.folder)
            for metadata in layers.values()
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._rows_folder)
            .parquet(*paths)
        )
        if keys is not None and self._part is not None:
            df = df.filter(
                col("part").isin(
                    [
                        partition
                        for (partition,) in keys.select(self._part).distinct().collect()
                    ]
                )
            )
        return df.drop("attempt", "part")

    def _resolved(
        self, row_versions: DataFrame, commit_numbers: list[int]
    ) -> DataFrame:
        if not self.key or len(commit_numbers) == 1:
            return row_versions.drop("commit_no")
        replacements = row_versions.filter(
            (col("commit_no") > min(commit_numbers)) & self._replacing
        )
        latest_commits = replacements.groupBy(self.key).agg(
            F.max("commit_no").alias("_newest")
        )
        is_superseded = is_true((col("commit_no") < col("_newest")) & self._replaceable)
        return (
            null_safe_join(row_versions, latest_commits, self.key, "left")
            .filter(~is_superseded)
            .drop("commit_no", "_newest")
        )


def _compaction_span(number: int) -> int:
    """Return how many commits are compacted into commit `number`, including itself."""
    span = 1
    while (number + 1) % (span * COMPACTION_FAN_IN) == 0:
        span *= COMPACTION_FAN_IN
    return span
