"""Parquet tables partitioned by key hash, so that looking up a few keys scans few partitions.

The buckets are the nodes on one level of a binary tree over the hash space, with the level chosen
from the table size. A lookup filters on its keys' nodes at every level, so it does not need to
know which level was written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.keyed import key_hash
from waypost.sources.editions import write_parquet
from waypost.workspace import new_scratch_dir

BUCKET_COLUMN = "bucket"
BUCKET_ROWS_SETTING = "spark.waypost.bucketRows"
_DEFAULT_BUCKET_ROWS = 250_000
_BUCKET_TREE_DEPTH = 16


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], about: int) -> None:
    """Write ``df`` to a new directory, targeting `BUCKET_ROWS_SETTING` rows per bucket.

    ``about`` is the estimated row count of ``df``.
    """
    rows_per_bucket = df.sparkSession.conf.get(
        BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS)
    )
    level = min((about // int(rows_per_bucket)).bit_length(), _BUCKET_TREE_DEPTH)
    bucket_id = F.shiftright(_leaf_bucket_id(df, keys), _BUCKET_TREE_DEPTH - level)
    write_parquet(df.withColumn(BUCKET_COLUMN, bucket_id), path, BUCKET_COLUMN)


def materialize_bucketed(df: DataFrame, keys: Sequence[str], about: int) -> DataFrame:
    """Write buckets to a scratch directory that is deleted on application exit, and read it back."""
    scratch_dir = new_scratch_dir(df.sparkSession)
    write_bucketed(df, scratch_dir.path, keys, about)
    scratch_dir.discard_on_exit()
    reader = df.sparkSession.read.schema(f"{df.schema.toDDL()}, {BUCKET_COLUMN} int")
    return reader.parquet(scratch_dir.path)


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a scan to the buckets of the keys in ``keys_df``. Collects at most 65,536 bucket IDs."""
    leaf_ids = [
        leaf_id
        for (leaf_id,) in keys_df.select(_leaf_bucket_id(keys_df, keys))
        .distinct()
        .collect()
    ]
    bucket_ids = {0} | {
        leaf_id >> height
        for leaf_id in leaf_ids
        for height in range(_BUCKET_TREE_DEPTH + 1)
    }
    return bucketed_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(bucket_ids)))})"
    )


def _leaf_bucket_id(df: DataFrame, keys: Sequence[str]) -> Column:
    return (
        F.shiftrightunsigned(key_hash(df, keys), 64 - _BUCKET_TREE_DEPTH)
        + (1 << _BUCKET_TREE_DEPTH)
    ).cast("int")
