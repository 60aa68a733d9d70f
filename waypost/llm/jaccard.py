"""Near-duplicate detection using a blocked sparse product of the document-by-shingle matrix.

Multiplying the matrix by its transpose gives the overlap of every document pair. Size and prefix
filters prune most of the product up front: rows that share too few shingles with the corpus, and
pairs of row blocks whose rarest shingles are disjoint. The remaining tiles (block pairs) are
multiplied exactly, and each emits a spanning forest instead of all its matching pairs.

Counting matches requires every tile within a cluster. Finding only the clusters does not: a few
tiles connect a large cluster, after which its blocks need no further comparison with each other.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from waypost.llm.corpus import deduplicate_by_id
from waypost.llm.incidence import SimilarityConfig, build_incidence_rows
from waypost.llm.tasks import WIDE_ROW_OPTIONS, map_batches, map_groups
from waypost.operators.graphs import connected_components
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace, materialize

# Each row counts as at least this many entries, which also bounds the number of rows per block.
_MIN_ROW_WEIGHT = 256
# A column whose outer product fills this fraction of a tile is faster to multiply in a dense panel.
_DENSE_THRESHOLD = 1 / 4096
_PANEL_CELLS = 1 << 22

_BLOCK_COLUMNS = ("block", "weight", "crowd")
_PREFIX_SCHEMA = pa.schema(
    dict.fromkeys(["shingle", *_BLOCK_COLUMNS, "size", "reach"], pa.int64())
)
_FOREST_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "root", "links"], pa.int64()))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = 1 << 18,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id, n_links``.

    Each document is represented by its distinct word shingles, with A-Z lowercased; a text shorter
    than one shingle uses its whole word sequence as its only shingle. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts direct matches, including exact
    duplicates. The similarity threshold is inclusive. ``block_entries`` bounds the work per task
    and does not affect the result.

    Null or wordless texts have an empty set and no matches. Texts are never truncated, duplicate
    ids are resolved by `deduplicate_by_id`, other columns are ignored, and empty input gives an
    empty result.
    """
    with ScratchSpace(WIDE_ROW_OPTIONS) as scratch:
        rows = build_incidence_rows(
            deduplicate_by_id(docs.select("doc_id", "text")), similarity, scratch
        )
        members = scratch.store(
            _assign_blocks(_candidate_shingle_sets(rows), rows, block_entries)
        )
        tiles = scratch.store(_candidate_tiles(members, similarity))
        forest = scratch.store(
            _multiply_tiles(tiles, members, similarity, block_entries)
        )
        return materialize(_label_documents(rows, members, forest, similarity))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = 1 << 18,
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicate_groups` cluster, with all columns.

    Matches are not counted, so the number of tiles multiplied for a large cluster grows linearly
    with its size rather than quadratically.
    """
    docs = deduplicate_by_id(docs)
    with ScratchSpace(WIDE_ROW_OPTIONS) as scratch:

        def compute_forest(tiles: DataFrame, members: DataFrame) -> DataFrame:
            forest = _multiply_tiles(
                scratch.store(tiles), members, similarity, block_entries
            )
            return scratch.store(forest)

        rows = build_incidence_rows(docs.select("doc_id", "text"), similarity, scratch)
        members, forests = (
            scratch.store(
                _assign_blocks(_candidate_shingle_sets(rows), rows, block_entries)
            ),
            [],
        )
        if not (tree_tiles := _parent_child_tiles(members)).isEmpty():
            forests.append(compute_forest(tree_tiles, members))
            candidates = _assign_large_clusters(members, forests[0], block_entries)
            members = scratch.replace(
                members, _assign_blocks(candidates, members, block_entries)
            )
        forests.append(compute_forest(_candidate_tiles(members, similarity), members))
        clusters = _label_documents(
            rows, members, reduce(DataFrame.union, forests), similarity
        )
        duplicate_ids = materialize(
            clusters.filter("doc_id != component_id").select("doc_id")
        )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def _candidate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one row per fingerprint (``kind``) that may match, with ``crowd`` initially null."""
    matchable_rows = rows.filter(F.col("landmark").isNotNull())
    return matchable_rows.groupBy("kind", "landmark", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.lit(None).cast("bigint").alias("crowd"),
    )


def _total_weight() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_ROW_WEIGHT)))


def _assign_blocks(
    candidates: DataFrame, rows: DataFrame, block_entries: int
) -> DataFrame:
    """Partition ``candidates`` into blocks of bounded ``weight`` and join shingles from ``rows``.

    Blocks with the same blocking key (``landmark``) form a binary tree, in which every block
    except the root has a ``parent``.
    """
    num_parts = F.ceil(_total_weight() / block_entries)
    key_stats = candidates.groupBy("landmark").agg(
        num_parts.alias("parts"),
        F.ceil(_total_weight() / num_parts).alias("weight"),
        (F.count("*") > 1).alias("has_company"),
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    parent = F.when(part > 0, F.xxhash64("landmark", F.shiftright(part, 1)))
    assigned = lookup(candidates, key_stats, ["landmark"]).withColumns(
        {"block": F.xxhash64("landmark", part), "parent": parent}
    )
    return assigned.drop("parts").join(
        rows.select("doc_id", "shared").dropna(), "doc_id"
    )


def _parent_child_tiles(members: DataFrame) -> DataFrame:
    """Return ``host, guest, weight`` per parent-child block pair, at most three tiles per block."""
    tiles = members.select("parent", "block", "weight").dropna().distinct()
    return tiles.toDF("host", "guest", "weight")


def _assign_large_clusters(
    members: DataFrame, forest: DataFrame, block_entries: int
) -> DataFrame:
    """Return the candidates with ``crowd`` set for components of ``forest`` larger than a block.

    That cluster id also becomes their blocking key, so each large cluster gets its own blocks.
    """
    candidates = members.select("kind", "landmark", "n_shingles", "doc_id", "copies")
    clustered = candidates.join(_forest_components(forest), "doc_id", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "doc_id"))
    large_cluster_id = F.when(
        _total_weight() > block_entries, F.xxhash64("component")
    ).alias("crowd")
    labelled = lookup(
        clustered,
        clustered.groupBy("component").agg(large_cluster_id).dropna(),
        ["component"],
    )
    return labelled.withColumn("landmark", F.coalesce("crowd", "landmark")).drop(
        "component"
    )


def _forest_components(forest: DataFrame) -> DataFrame:
    edges = forest.select("doc_id", "root").toDF("src", "dst")
    return connected_components(edges).toDF("doc_id", "component")


def _candidate_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``host, guest, weight`` for block pairs that may hold a match, the smaller as guest.

    Uses prefix filtering: two rows can only overlap in their rarest common shingle and those after
    it. That bounds the size of a matching set and rules out any match beyond a short prefix. Tiles
    within a large cluster (``crowd``) are skipped because its rows are already connected.
    """
    prefixes = (
        map_batches(members, partial(_emit_prefixes, similarity), _PREFIX_SCHEMA)
        .groupBy("shingle", *_BLOCK_COLUMNS)
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    join_condition = F.expr(
        "host.shingle = guest.shingle AND host.size <= guest.reach AND guest.size <= host.reach "
        "AND (guest.weight, guest.block) < (host.weight, host.block) "
        "AND (host.crowd = guest.crowd) IS NOT TRUE"
    )
    prefix_matches = prefixes.alias("host").join(
        prefixes.hint("merge").alias("guest"), join_condition
    )
    self_pairs = members.filter("has_company AND crowd IS NULL").select(
        "block", "block", "weight"
    )
    cross_pairs = prefix_matches.select("host.block", "guest.block", "guest.weight")
    column_names = "host", "guest", "weight"
    return (
        cross_pairs.toDF(*column_names).union(self_pairs.toDF(*column_names)).distinct()
    )


def _emit_prefixes(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows, sizes = _unpack_shingles(batch), batch["n_shingles"].to_numpy()
        shared_counts = np.array([len(row) for row in rows])
        prefix_lengths = shared_counts - similarity.least_overlap(sizes) + 1
        row_idx = lengths_to_parent_indices(prefix_lengths)
        max_sizes = similarity.largest_partner(
            sizes[row_idx], shared_counts[row_idx] - concat_ranges(0, prefix_lengths)
        )
        shingles = np.concatenate(
            [row[:length] for row, length in zip(rows, prefix_lengths)]
        )
        block_columns = (batch[name].take(row_idx) for name in _BLOCK_COLUMNS)
        yield pa.record_batch(
            [shingles, *block_columns, sizes[row_idx], max_sizes], schema=_PREFIX_SCHEMA
        )


def _unpack_shingles(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.int64) for packed in rows["shared"].to_pylist()]


def _multiply_tiles(
    tiles: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_entries: int,
) -> DataFrame:
    """Multiply each ``host`` block by its ``guest`` blocks, salted to about one full block per task."""
    salt_counts = tiles.groupBy("host").agg(
        F.ceil(F.sum("weight") / block_entries).alias("visits")
    )
    salt = F.pmod(F.xxhash64("guest"), F.col("visits")).alias("visit")
    tiles_with_counts = lookup(tiles, salt_counts, ["host"])
    right_blocks, left_blocks = (
        tiles_with_counts.select(
            "host", salt, F.col(side).alias("block"), F.lit(side).alias("side")
        )
        for side in ("guest", "host")
    )
    block_rows = members.select("block", "doc_id", "n_shingles", "copies", "shared")
    tile_rows = right_blocks.union(left_blocks.distinct()).join(
        block_rows.hint("merge"), "block"
    )
    return map_groups(
        tile_rows, ["host", "visit"], partial(_link_tile, similarity), _FOREST_SCHEMA
    )


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the tile-local component ``root`` and match count for each matched row of a tile."""
    is_left = tile["side"].to_numpy() == "host"
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    if not len(left):
        return _FOREST_SCHEMA.empty_table()
    rows = _unpack_shingles(tile)
    ids, sizes, doc_counts, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "block")
    )
    overlap = overlap_counts([rows[row] for row in left], [rows[row] for row in right])
    is_match = sizes[right] <= similarity.largest_partner(sizes[left, None], overlap)
    # When a block is compared with itself, keep one triangle so each pair is counted once.
    is_match &= (blocks[right] != blocks[left[0]]) | (ids[left, None] < ids[right])
    match_counts = np.zeros(len(ids), np.int64)
    match_counts[left], match_counts[right] = (
        is_match @ doc_counts[right],
        doc_counts[left] @ is_match,
    )
    roots = ids.copy()
    for component in _bipartite_components(
        is_match | (ids[left, None] == ids[right]), left, right
    ):
        roots[component] = ids[component].min()
    return pa.table([ids, roots, match_counts], schema=_FOREST_SCHEMA).filter(
        match_counts > 0
    )


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return ``left @ right.T`` for sparse binary matrices given as rows of distinct column keys.

    The result is a sum of one outer product per column. Sparse columns are accumulated cell by
    cell, and dense columns are multiplied in panels.
    """
    left_rows, right_rows = (
        lengths_to_parent_indices([len(row) for row in side]) for side in (left, right)
    )
    keys, columns = np.unique(np.concatenate(left + right), return_inverse=True)
    left_columns, right_columns = np.split(columns, [len(left_rows)])
    left_counts = np.bincount(left_columns, minlength=len(keys))
    right_counts = np.bincount(right_columns, minlength=len(keys))
    is_dense = left_counts * right_counts > len(left) * len(right) * _DENSE_THRESHOLD

    pair_counts = np.where(is_dense, 0, right_counts)[left_columns]
    by_column = right_rows[np.argsort(right_columns)]
    cells = by_column[
        concat_ranges(lengths_to_offsets(right_counts)[left_columns], pair_counts)
    ]
    cells += np.repeat(left_rows * len(right), pair_counts)
    product = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), -1
    )

    dense_columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[columns]
    stacked_rows = np.concatenate([left_rows, right_rows + len(left)])
    dense_count = int(is_dense.sum())
    step = -(-_PANEL_CELLS // (len(left) + len(right)))
    for start in range(0, dense_count, step):
        width = min(step, dense_count - start)
        in_panel = np.flatnonzero(
            (dense_columns >= start) & (dense_columns < start + width)
        )
        panel = np.zeros((len(left) + len(right), width), np.float32)
        panel[stacked_rows[in_panel], dense_columns[in_panel] - start] = 1
        product += (panel[: len(left)] @ panel[len(left) :].T).astype(np.int64)
    return product


def _bipartite_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the connected components of a bipartite graph that contain a left node, using BFS."""
    unvisited_left = np.ones(len(left), bool)
    unvisited_right = np.ones(len(right), bool)
    while unvisited_left.any():
        frontier = np.flatnonzero(unvisited_left)[:1]
        component = []
        while len(frontier):
            unvisited_left[frontier] = False
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited_right
            )
            unvisited_right[neighbors] = False
            component += [left[frontier], right[neighbors]]
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & unvisited_left
            )
        yield np.concatenate(component)


def _label_documents(
    rows: DataFrame, members: DataFrame, forest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Two documents with the same fingerprint (kind) overlap in exactly their shared shingles.
    overlap = F.length("shared") / np.int64().itemsize
    meets_threshold = 100 * overlap >= similarity.min_percent * (
        2 * F.col("n_shingles") - overlap
    )
    match_count = F.zeroifnull("links") + F.when(
        F.col("alike"), F.col("copies") - 1
    ).otherwise(0)
    matched_fingerprints = (
        members.select("kind", "doc_id", "copies", meets_threshold.alias("alike"))
        .join(_forest_components(forest), "doc_id", "left")
        .join(
            forest.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .select(
            "kind",
            F.coalesce("component", "doc_id").alias("component"),
            match_count.alias("links"),
        )
        .filter(F.col("links") > 0)
    )
    return lookup(
        rows.select("doc_id", "n_shingles", "kind"), matched_fingerprints, ["kind"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )
