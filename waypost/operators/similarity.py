"""Similarity joins on short strings, using signature-based blocking to limit comparisons."""

import json
import math
from collections.abc import Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.text import trigrams
from waypost.operators.keyed import lookup, partitioned_join, semi_join, salted_join
from waypost.session import estimate_task_count
from waypost.workspace import materialize

_INTACT_SEGMENTS = 3
# Groups with at most this many queries are compared directly, which avoids shuffling signatures.
_MAX_DIRECT_QUERIES = 64
_MAX_LSH_BANDS = 40
_MAX_MINHASHES_PER_BAND = 16


def edit_distance_join(
    queries: DataFrame, targets: DataFrame, by: Sequence[str], max_edits: int
) -> DataFrame:
    """Join query and target ``key`` values whose Levenshtein distance is at most ``max_edits``.

    Returns ``by, key, match, edits``. In groups with few queries, every target is compared with
    every query. Only large groups use signature blocking, because it multiplies the row count.
    Both inputs are read more than once, so they should be materialized.
    """
    queries = queries.select(*by, "key")
    targets = targets.select(*by, "key")
    if by:
        group_sizes = queries.groupBy(*by).agg(F.count("*").alias("_queries"))
        large_groups = materialize(
            group_sizes.filter(F.col("_queries") > _MAX_DIRECT_QUERIES).select(*by)
        )
        direct_queries = lookup(queries, large_groups, by, "left_anti")
        direct_pairs = lookup(
            targets.withColumnRenamed("key", "match"), direct_queries, by, "inner"
        )
        large_group_targets = materialize(semi_join(targets, large_groups).distinct())
        blocked_pairs = _signature_pairs(
            semi_join(queries, large_groups), large_group_targets, by, max_edits
        )
        candidates = direct_pairs.unionByName(blocked_pairs)
    else:
        candidates = _signature_pairs(queries, targets, by, max_edits)
    edits = F.levenshtein("key", "match", max_edits).alias("edits")
    return (
        candidates.select(*by, "key", "match", edits)
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _signature_pairs(
    queries: DataFrame, targets: DataFrame, by: Sequence[str], max_edits: int
) -> DataFrame:
    """Return candidate pairs ``by, key, match`` of queries and targets that share a signature.

    Each target is split into ``max_edits + 3`` segments, so any match leaves at least three intact.
    A signature hashes three segments together, so one common word alone does not make a candidate.
    """
    num_segments = max_edits + _INTACT_SEGMENTS
    probes = _explode_signatures(queries, num_segments, max_edits)
    index = _explode_signatures(targets, num_segments, 0).withColumnRenamed(
        "key", "match"
    )
    return salted_join(probes, index, ["signature", *by]).drop("signature")


def _alignments(num_segments: int, max_edits: int) -> list[dict]:
    """Enumerate the feasible shifts of three intact segments, with the change in key length."""
    offsets = range(-max_edits, max_edits + 1)
    alignments = []
    for intact in combinations(range(num_segments), _INTACT_SEGMENTS):
        for *shifts, length_delta in product(offsets, repeat=_INTACT_SEGMENTS + 1):
            steps = list(
                pairwise(zip((-1, *intact, num_segments), (0, *shifts, length_delta)))
            )
            breaks_adjacency = any(
                b == a + 1 and shift_a != shift_b
                for (a, shift_a), (b, shift_b) in steps
            )
            if (
                not breaks_adjacency
                and sum(abs(b[1] - a[1]) for a, b in steps) <= max_edits
            ):
                alignments.append(
                    {"intact": intact, "shifts": shifts, "growth": length_delta}
                )
    return alignments


def _explode_signatures(
    keys: DataFrame, num_segments: int, max_edits: int
) -> DataFrame:
    schema = "array<struct<intact: array<int>, shifts: array<int>, growth: int>>"
    alignments = F.from_json(
        F.lit(json.dumps(_alignments(num_segments, max_edits))), schema
    )
    target_length = F.length("key") - F.col("growth")

    def extract_segment(index: int) -> Column:
        segment = F.col("intact")[index]
        start, end = (
            F.floor(s * target_length / num_segments) for s in (segment, segment + 1)
        )
        return F.substring("key", start + F.col("shifts")[index] + 1, end - start)

    signature = F.xxhash64(
        target_length, "intact", *map(extract_segment, range(_INTACT_SEGMENTS))
    )
    aligned = keys.select("*", F.inline(alignments))
    return aligned.select(*keys.columns, signature.alias("signature"))


def find_similar_keys(
    keys: DataFrame,
    by: Sequence[str],
    min_similarity: float,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Find pairs of distinct ``key`` values per group with trigram similarity >= ``min_similarity``.

    Returns ``by, key_a, key_b`` and their exact Jaccard ``similarity``. Candidates come from MinHash
    LSH and must match on a whole band, which one common word rarely causes. A pair exactly at the
    threshold is missed with probability ``false_negative_rate``, and more similar pairs far less
    often. The result is deterministic: every run misses the same pairs.
    """
    distinct_keys = keys.select(*by, "key").distinct()
    indexed_keys = materialize(
        distinct_keys.withColumn("key_no", F.monotonically_increasing_id())
    )
    num_bands, band_size = _choose_lsh_params(min_similarity, false_negative_rate)
    key_count = indexed_keys.count()
    num_tasks = estimate_task_count(keys.sparkSession, key_count * num_bands)
    signatures = _band_signatures(
        indexed_keys.repartition(num_tasks, "key_no"), by, num_bands, band_size
    )
    collisions = materialize(
        _colliding_signatures(signatures.repartition(num_tasks, "signature"))
    )

    collision_count = collisions.agg(F.sum("others")).first()[0] or 0
    num_tasks = estimate_task_count(keys.sparkSession, key_count + collision_count)
    sides = (
        collisions.select("signature", F.col("key_no").alias(name))
        for name in ("a_no", "b_no")
    )
    candidates = (
        salted_join(*sides, ["signature"], tasks=num_tasks)
        .filter("a_no < b_no")
        .drop("signature")
    )
    pairs = candidates.repartition(num_tasks, "a_no", "b_no").distinct()
    key_lookup = indexed_keys.select(
        "key_no", F.struct(F.struct(*by).alias("group"), "key")
    )
    for side in ("a", "b"):
        pairs = partitioned_join(
            pairs, key_lookup.toDF(f"{side}_no", side), [f"{side}_no"], num_tasks
        )

    # The inline generator blocks pushdown of both filters into the join. Otherwise the similarity
    # would be evaluated twice, and the group would become a join key, overriding the partition count.
    trigram_sets = trigrams("a.key").alias("x"), trigrams("b.key").alias("y")
    same_group = (F.col("a.group") == F.col("b.group")).alias("together")
    return (
        pairs.select("a", "b", F.inline(F.array(F.struct(*trigram_sets, same_group))))
        .filter("together")
        .select(
            "a.group.*",
            F.least("a.key", "b.key").alias("key_a"),
            F.greatest("a.key", "b.key").alias("key_b"),
            (F.size(F.array_intersect("x", "y")) / F.size(F.array_union("x", "y"))),
        )
        .toDF(*by, "key_a", "key_b", "similarity")
        .filter(F.col("similarity") >= min_similarity)
    )


def _choose_lsh_params(
    min_similarity: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the band count and MinHashes per band, using the largest bands `_MAX_LSH_BANDS` allows."""
    for band_size in range(_MAX_MINHASHES_PER_BAND, 0, -1):
        match_prob = min_similarity**band_size
        num_bands = (
            math.ceil(math.log(false_negative_rate) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )
        if num_bands <= _MAX_LSH_BANDS:
            break
    return num_bands, band_size


def _band_signatures(
    indexed_keys: DataFrame, by: Sequence[str], num_bands: int, band_size: int
) -> DataFrame:
    """Return ``key_no, signature`` per band. Hashes are seeded by group to keep groups separate."""
    minhashes = (F.min(F.xxhash64("hash", F.lit(seed))) for seed in range(band_size))
    return (
        indexed_keys.withColumn("trigram", F.explode(trigrams("key")))
        .withColumn("gram", F.xxhash64(*by, "trigram"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("hash", F.xxhash64("gram", "band"))
        .groupBy("key_no", "band")
        .agg(F.xxhash64(*minhashes).alias("signature"))
        .drop("band")
    )


def _colliding_signatures(signatures: DataFrame) -> DataFrame:
    """Keep the few rows with a shared signature, adding their collision count as ``others``.

    Rows with a unique signature cannot form a candidate pair.
    """
    collision_count = F.count("*").over(Window.partitionBy("signature")) - 1
    return signatures.withColumn("others", collision_count).filter(F.col("others") > 0)
