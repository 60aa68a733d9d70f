"""Skew-resistant running totals, forward fills and medians over ordered groups.

A window over a whole group runs in a single task, so groups are split into consecutive blocks.
Windows run within each block, each block is aggregated to one row, and a second window over those
rows computes the value carried into each block. The input is read twice, so it should be
materialized.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waypost.operators.keyed import lookup
from waypost.workspace import materialize

BLOCK_ROWS_SETTING = "spark.waypost.blockRows"
_DEFAULT_BLOCK_ROWS = 5_000
_MAX_BOUNDARIES = 10_000
_SAMPLED_ROWS_PER_BLOCK = 20
_LINE_BLOCK_BITS = 14


@dataclass(frozen=True)
class Ordering:
    """A blocked window specification: partition by non-null ``keys`` and sort by ``order``.

    ``order`` must have no ties and ``block`` must be non-decreasing along it. ``divided`` must be
    true for all rows of a group with more than one block; other groups skip the second pass.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    divided: Column

    def within_block(self, frame_end: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    def earlier_blocks(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy("_block")
        return window.rowsBetween(Window.unboundedPreceding, -1)


def line_order(keys: Sequence[str]) -> Ordering:
    """Order lines by ``line_no``. It is unique within a file, so a block has at most 16,384 rows."""
    return Ordering(
        keys, ["line_no"], F.shiftright("line_no", _LINE_BLOCK_BITS), F.lit(True)
    )


def state_order(*extra_cols: str) -> Ordering:
    """Order each state's lines by site, ``line_no`` and ``extra_cols``, using per-file blocks."""
    block = F.struct("site_id", F.shiftright("line_no", _LINE_BLOCK_BITS))
    return Ordering(
        ["state_code"], ["site_id", "line_no", *extra_cols], block, F.lit(True)
    )


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Range-partition and materialize ``rows``, using the roughly equal partitions as blocks.

    Works for any sort order.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return materialize(partitioned), Ordering(keys, order, F.col("_range"), F.lit(True))


def time_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Ordering:
    """Order events per key; ``order`` is a timestamp column followed by integer tie-breakers.

    Hot keys in ``rows`` are split into blocks of roughly equal size, even when their events are
    bursty or share a timestamp. Block boundaries affect only parallelism, not results.
    """
    time_col, *tie_breakers = order
    key_hash = F.xxhash64(*keys)
    sort_key = F.array(
        key_hash,
        F.unix_micros(time_col),
        *(F.col(c).cast("bigint") for c in tie_breakers),
    )
    boundaries = _sample_boundaries(rows.select(sort_key.alias("position")))
    if not boundaries:
        return Ordering(keys, order, F.lit(0), F.lit(False))
    is_hot_key = key_hash.isin({boundary[0] for boundary in boundaries})
    return Ordering(
        keys,
        order,
        F.when(is_hot_key, _bucket_index(boundaries, sort_key)).otherwise(0),
        is_hot_key,
    )


def _sample_boundaries(sort_keys: DataFrame) -> list[list[int]]:
    """Return sampled block boundaries, in ascending order, for keys large enough to fill a block.

    The block size is `BLOCK_ROWS_SETTING`, increased if needed to stay within 10,000 boundaries.
    This caps the sample at about 200,000 rows regardless of table size.
    """
    configured_rows = sort_keys.sparkSession.conf.get(
        BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)
    )
    block_rows = max(int(configured_rows), sort_keys.count() // _MAX_BOUNDARIES)
    step = min(block_rows, _SAMPLED_ROWS_PER_BLOCK)

    def is_boundary(sort_key: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get("sample", index + offset)[0] for offset in (-step, step)
        )
        return (index % step == 0) & sort_key[0].isin(prev_hash, next_hash)

    sorted_sample = F.sort_array(F.collect_list("position")).alias("sample")
    sampled = sort_keys.sample(step / block_rows, seed=0).agg(sorted_sample)
    return sampled.select(F.filter("sample", is_boundary)).first()[0]


def _bucket_index(boundaries: list[list[int]], sort_key: Column) -> Column:
    """Count the ``boundaries`` at or before ``sort_key`` using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.get(boundary_array, index + stride - 1) <= sort_key, stride
        ).otherwise(0)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def running_total(
    rows: DataFrame, ordering: Ordering, amount: Column, name: str
) -> DataFrame:
    """Add the column ``name``: the sum of the non-null ``amount`` up to and including each row."""
    blocked = rows.withColumn("_block", ordering.block)
    block_offsets = (
        blocked.filter(ordering.divided)
        .groupBy(*ordering.keys, "_block")
        .agg(F.sum(amount).alias("_before"))
        .withColumn("_before", F.sum("_before").over(ordering.earlier_blocks()))
        .dropna(subset=["_before"])
    )
    return (
        blocked.withColumn(
            name, F.sum(amount).over(ordering.within_block(Window.currentRow))
        )
        .join(block_offsets, [*ordering.keys, "_block"], "left")
        .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0)))
        .drop("_block", "_before")
    )


def with_row_number(rows: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add the column ``name``: each row's 1-based position in its group."""
    return running_total(rows, ordering, F.lit(1), name)


def last_seen(
    rows: DataFrame,
    ordering: Ordering,
    values: Mapping[str, Column],
    include_own: bool = True,
) -> DataFrame:
    """Forward-fill ``values``: add a column per entry with its last non-null value in the group."""
    blocked = rows.withColumn("_block", ordering.block)
    sort_key = F.struct(*ordering.order)
    carry_cols = {name: f"_before_{name}" for name in values}
    preceding_blocks = ordering.earlier_blocks()
    carry_over = (
        blocked.filter(ordering.divided)
        .groupBy(*ordering.keys, "_block")
        .agg(
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(
                    carry_cols[name]
                )
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                c: F.last(c, ignorenulls=True).over(preceding_blocks)
                for c in carry_cols.values()
            }
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    window = ordering.within_block(Window.currentRow if include_own else -1)
    block_fills = {
        name: F.last(value, ignorenulls=True).over(window)
        for name, value in values.items()
    }
    return (
        blocked.withColumns(block_fills)
        .join(carry_over, [*ordering.keys, "_block"], "left")
        .withColumns({name: F.coalesce(name, carry_cols[name]) for name in values})
        .drop("_block", *carry_cols.values())
    )


def with_previous(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add the struct ``previous``: ``columns`` lagged by one row, null for a group's first row."""
    return last_seen(
        rows, ordering, {"previous": F.struct(*columns)}, include_own=False
    )


def median_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``points`` count and exact lower medians ``centre_lat, centre_lng``.

    Coordinates are pre-aggregated into value counts, so no task has to hold all of a group's
    values, as it would with the built-in exact median.
    """
    coordinates = points.unpivot(list(keys), ["lat", "lng"], "axis", "value")
    group_keys = [*keys, "axis"]
    counts, ordering = partition_by_range(
        coordinates.groupBy(*group_keys, "value").count(), group_keys, ["value"]
    )
    ranked = running_total(counts, ordering, F.col("count"), "rank")
    group_sizes = counts.groupBy(*group_keys).agg(F.sum("count").alias("points"))
    upper_half = lookup(ranked, group_sizes, group_keys).filter(
        F.col("rank") * 2 >= F.col("points")
    )
    return upper_half.groupBy(*keys).agg(
        F.max("points").alias("points"),
        *(
            F.min(F.when(F.col("axis") == axis, F.col("value"))).alias(f"centre_{axis}")
            for axis in ("lat", "lng")
        ),
    )
