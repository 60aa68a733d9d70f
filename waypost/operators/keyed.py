"""Deduplicate, aggregate and join rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from waypost.session import get_shuffle_partitions, is_skew_join_enabled
from waypost.workspace import materialize

BROADCAST_KEYS_SETTING = "spark.waypost.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 1_000_000
_SAMPLED_ROWS_PER_PARTITION = 20


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus any ``aggregates``.

    Uses an aggregation rather than a window, so each task emits one row per key regardless of skew.
    """
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*version)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def rollup(
    rows: DataFrame, levels: dict[str, str], counts: dict[str, Column]
) -> DataFrame:
    """Aggregate ``counts`` at each ``level``; ``levels`` maps level names to grouping columns.

    Unlike Spark's built-in rollup, this returns the grand total (``all``) even for empty input.
    """
    keys = list(levels.values())
    level_names = F.lit([*reversed(levels), "all"])
    totals = rows.rollup(*keys).agg(
        F.get(level_names, F.bit_count(F.grouping_id())).alias("level"),
        *(count.alias(name) for name, count in counts.items()),
    )
    default_row = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    return (
        totals.unionByName(default_row, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts))
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``rows`` across tasks, but only if both sides come directly from
    a shuffle, which is not the case for a table just aggregated by ``keys``. The extra hash join
    key forces a shuffle on each side, and sorts faster than URLs with a common prefix.

    Falls back to salting if skew join optimisation is disabled in the session.
    """
    if not is_skew_join_enabled(rows.sparkSession):
        return _salted_lookup(rows, table, keys, how)
    left, right = (df.withColumn("_spread", key_hash(df, keys)) for df in (rows, table))
    return left.join(right, ["_spread", *keys], how).drop("_spread")


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, casting integers to bigint so the hash is independent of width."""
    int_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    return F.xxhash64(
        *(F.col(key).cast("bigint") if key in int_cols else key for key in keys)
    )


def _salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt ``rows`` and join, replicating ``table`` rows only for the salts used by their key."""
    # The salt must be deterministic: the rows are read twice, and floating-point sums can differ
    # between reads.
    stable_cols = [
        name for name, dtype in rows.dtypes if dtype in ("bigint", "int", "string")
    ]
    num_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn(
        "_spread", F.pmod(F.xxhash64(*keys, *stable_cols), num_salts)
    )
    replicated = table.join(salted.select(*keys, "_spread").distinct(), list(keys))
    return salted.join(replicated, ["_spread", *keys], how).drop("_spread")


def semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match a row of ``keys`` on all columns of ``keys``.

    With few keys this is only a scan, which avoids shuffling the whole table in a later join.
    """
    return lookup(table, keys.distinct(), keys.columns, "left_semi")


def prefilter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``table`` that cannot match ``keys``, if possible without a shuffle.

    ``keys`` is counted first. If it has at most `BROADCAST_KEYS_SETTING` rows, their 8-byte hashes
    are broadcast to the scan; otherwise the table is returned unfiltered. The caller must therefore
    still perform the join.
    """
    limit = table.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)
    )
    if keys.count() > int(limit):
        return table
    key_hashes = F.broadcast(keys.select(key_hash(keys, keys.columns).alias("_wanted")))
    return table.join(
        key_hashes, key_hash(table, keys.columns) == F.col("_wanted"), "left_semi"
    )


def partitioned_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Run an inner shuffle hash join in ``tasks`` partitions, for exploded inputs without skew.

    Each task holds only its partition of ``table`` and streams ``rows`` against it. Neither side is
    broadcast or sorted, regardless of Spark's size estimates.
    """
    build_side = table.repartition(tasks, *keys).hint("shuffle_hash")
    return rows.repartition(tasks, *keys).join(build_side, list(keys))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    part_rows: int = 2_000,
    tasks: int | None = None,
) -> DataFrame:
    """Run a salted inner join for inputs that may both have many rows for the same key.

    The cost of such a key is the product of its row counts, which AQE cannot detect from partition
    sizes. Each hot key's ``right`` rows are therefore salted into buckets of about ``part_rows``,
    and its ``left`` rows are replicated to every bucket. Neither side is broadcast, because size
    estimates do not account for exploded rows. If ``tasks`` is set, `partitioned_join` is used.
    """

    def inner_join(
        left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        if tasks:
            return partitioned_join(left_df, right_df, on, tasks)
        return left_df.join(right_df.hint("merge"), list(on))

    fraction = min(1.0, _SAMPLED_ROWS_PER_PARTITION / part_rows)
    bucket_estimate = F.ceil(F.count("*") / (part_rows * fraction)).alias("_parts")
    bucket_counts = (
        right.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(bucket_estimate)
    )
    hot_keys = materialize(bucket_counts.filter(F.col("_parts") > 1))
    if hot_keys.isEmpty():
        return inner_join(left, right, keys)

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    num_buckets = F.coalesce("_parts", F.lit(1))
    replicated_left = add_salt(left, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), num_buckets))
    return inner_join(replicated_left, salted_right, [*keys, "_salt"]).drop("_salt")
