"""Merge-on-read Parquet tables that support upserts without a full rewrite."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.operators.keyed import latest, semi_join
from waypost.sources.buckets import BUCKET_COLUMN, prune_buckets, write_bucketed
from waypost.sources.editions import (
    INCREMENTAL,
    FULL_SNAPSHOT,
    OutputVersion,
    VersionedOutput,
)

MergeFunction = Callable[[DataFrame], DataFrame]
_FOLDED, _BUCKETED = "folded", "bucketed"
# Compaction skips an older compacted version with more than this multiple of the rows being merged.
_COMPACTION_RATIO = 4


def newest(keys: Sequence[str], order_by: Sequence[str] = ()) -> MergeFunction:
    """Build a merge function that keeps each key's latest row by ``order_by``, then write order."""
    return lambda df: latest(df, keys, [*order_by, "edition"])


class UpsertTable:
    """A merge-on-read table that stores each upsert as a new version.

    The cost of an upsert depends on its own size, not the table's. ``merge_fn`` reduces stored
    rows, which carry their version in ``edition``, to one per key, and must be associative. If the
    table has a boolean ``deleted`` column, a merged row that sets it is a tombstone for its key.

    After ``compact_after`` versions, the recent ones are compacted into one to bound read cost.
    Much larger compacted versions are skipped, so a row is rewritten a logarithmic number of times.
    Compacted versions are bucketed by ``bucket_by``, the table's lookup key, so that a read of a
    few keys can prune most buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: MergeFunction,
        compact_after: int = 32,
        bucket_by: Sequence[str] = (),
    ):
        self.editions = VersionedOutput(spark, root)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge_fn
        self._compact_after = compact_after
        self._bucket_by = bucket_by

    def exists(self) -> bool:
        return self.editions.exists()

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Scan every stored version of every row, unmerged, for filters that tolerate stale rows.

        If ``near`` is given, its ``bucket_by`` values are used for best-effort bucket pruning.
        """
        return self._scan(self.editions.live(), near)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in ``only``.

        The filter is applied before the merge, so only the requested keys are shuffled.
        """
        df = self.versions() if only is None else semi_join(self.versions(only), only)
        if any(
            version.kind != FULL_SNAPSHOT or version.spares
            for version in self.editions.live()
        ):
            df = self._merge(df)
        if "deleted" in self._columns:
            df = df.filter(~F.col("deleted"))
        return df.select(*self._columns)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Atomically upsert ``df``, which must have one row per key, and return the written rows.

        A ``tag`` makes the call idempotent, so a restarted job can safely retry it.
        """
        version = self.editions.tagged(tag) if tag else None
        if version is None:
            num_versions = len(self.editions.live())
            if num_versions >= self._compact_after:
                self._compact()
            needs_merge = num_versions or "deleted" in self._columns
            with self.editions.writing(
                INCREMENTAL if needs_merge else FULL_SNAPSHOT, tag
            ) as version:
                df.select(*self._columns).write.parquet(version.path)
        return self.editions.scan([version], self._schema).select(*self._columns)

    def _scan(
        self, versions: Sequence[OutputVersion], near: DataFrame | None = None
    ) -> DataFrame:
        bucketed_versions = [
            version for version in versions if version.tag == _BUCKETED
        ]
        unbucketed_df = self.editions.scan(
            versions[len(bucketed_versions) :], self._schema
        )
        if not bucketed_versions:
            return unbucketed_df
        # Scan each version separately: an empty one has no bucket directories, so its layout differs.
        scans = (
            self.editions.scan([version], f"{self._schema}, {BUCKET_COLUMN} int")
            for version in bucketed_versions
        )
        bucketed_df = reduce(DataFrame.unionByName, scans)
        if near is not None and set(self._bucket_by) <= set(near.columns):
            bucketed_df = prune_buckets(bucketed_df, near, self._bucket_by)
        return bucketed_df.drop(BUCKET_COLUMN).unionByName(unbucketed_df)

    def _compact(self) -> None:
        tag = _BUCKETED if self._bucket_by else _FOLDED
        live_versions = self.editions.live()
        retained = [version for version in live_versions if version.tag == tag]
        row_count = self._scan(live_versions[len(retained) :]).count()
        while (
            retained
            and (older_count := self._scan(retained[-1:]).count())
            <= _COMPACTION_RATIO * row_count
        ):
            row_count += older_count
            retained.pop()
        # Keep tombstones as long as a retained version may still contain their keys.
        merged_df = (
            self._merge(self._scan(live_versions[len(retained) :]))
            if retained
            else self.read()
        )
        compacted_df = merged_df.select(*self._columns)
        with self.editions.writing(
            FULL_SNAPSHOT, tag, [version.number for version in retained]
        ) as new_version:
            if self._bucket_by:
                write_bucketed(
                    compacted_df, new_version.path, self._bucket_by, row_count
                )
            else:
                compacted_df.write.parquet(new_version.path)
