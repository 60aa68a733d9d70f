"""Build the sparse document-by-shingle incidence matrix, pruned for computing pairwise overlaps.

A shingle that occurs in only one document contributes to no overlap. To drop those, entries are
shuffled as packed arrays into column blocks and counted, and the shared ones are then shuffled
into row blocks. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import ngram_hashes, mix64, lengths_to_offsets, runs
from waypost.llm.corpus import compute_num_groups, total_text_bytes
from waypost.llm.tasks import map_batches, map_groups, rows_to_batch, split_batches
from waypost.llm.words import as_bytes, hash_words
from waypost.workspace import ScratchSpace

_TEXT_BYTES_PER_BATCH = 2 << 20
_TEXT_BYTES_PER_BLOCK = 4 << 20
_SAMPLED_SHARE = 0.02
_MAX_SAMPLED_BYTES = 1 << 30
_MIN_SAMPLED_COUNT = 8
_MAX_COMMON_SHINGLES = 250_000

# An entry's level is the bit length of its shingle's document frequency, so rare shingles sort
# first. Two levels are reserved: for uncounted entries, and for a per-row entry with the set size.
_UNCOUNTED, _ROW_SIZE, _COMMON = 0, 1, 64

_PACKED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.binary(),
        "shingles": pa.binary(),
        "levels": pa.binary(),
    }
)
_INCIDENCE_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "kind": pa.binary(),
        "landmark": pa.int64(),
        "shared": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-gram Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this ``size`` needs to match any other set."""
        return -(-size * self.min_percent // 100)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that matches one of this ``size``, given ``overlap``."""
        return overlap * (100 + self.min_percent) // self.min_percent - size


class _Entries(NamedTuple):
    doc_ids: np.ndarray
    shingles: np.ndarray
    levels: np.ndarray

    @classmethod
    def unpack(cls, block: pa.Table) -> "_Entries":
        field_dtypes = zip(cls._fields, (np.int64, np.int64, np.uint8))
        return cls(
            *(
                np.frombuffer(b"".join(block[f].to_pylist()), dtype)
                for f, dtype in field_dtypes
            )
        )

    def take(self, chosen: np.ndarray) -> "_Entries":
        return _Entries(*(values[chosen] for values in self))

    def pack(self, keys: np.ndarray, blocks: int) -> pa.RecordBatch:
        """Hash-partition the entries by ``keys`` and return one packed row per non-empty block."""
        block_ids = (mix64(keys) % blocks).astype(np.min_scalar_type(blocks))
        order = np.argsort(block_ids, kind="stable")
        entries, block_ids = self.take(order), block_ids[order]
        rows = (
            (
                int(block_ids[start]),
                *(values[start : start + count].tobytes() for values in entries),
            )
            for start, count in zip(*runs(block_ids))
        )
        return rows_to_batch(rows, _PACKED_SCHEMA)


def build_incidence_rows(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Materialize one incidence row per document. ``docs`` must have unique ids.

    ``n_shingles`` is the size of the document's shingle set. ``shared`` packs the shingles that
    also occur in other documents, rarest first; it is null if there are too few for any match.
    ``landmark`` is a blocking key: a shared shingle that near duplicates tend to agree on. ``kind``
    is a fingerprint of the set size and shared shingles. Rows with the same ``kind``, such as exact
    duplicates or one form filled in differently, have identical overlaps with all other rows.
    """
    spark = docs.sparkSession
    text_bytes = total_text_bytes(docs)
    blocks = compute_num_groups(spark, text_bytes, _TEXT_BYTES_PER_BLOCK)
    common_broadcast = spark.sparkContext.broadcast(
        _find_common_shingles(docs, text_bytes, similarity)
    )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            entries = _build_entries(batch, similarity, *common_broadcast.value)
            keys = np.where(
                entries.levels == _UNCOUNTED, entries.shingles, entries.doc_ids
            )
            yield entries.pack(keys, blocks)

    by_column = map_batches(docs, partition_entries, _PACKED_SCHEMA)
    by_row = scratch.store(
        map_groups(
            by_column, ["block"], partial(_count_shingles, blocks), _PACKED_SCHEMA
        )
    )
    rows = scratch.store(
        map_groups(
            by_row,
            ["block"],
            partial(_assemble_rows, similarity),
            _INCIDENCE_ROW_SCHEMA,
        )
    )
    scratch.release(by_row)
    return rows


def _shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    words, offsets = hash_words([text.lower() for text in as_bytes(texts)])
    shingles = ngram_hashes(words, length).view(np.int64)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < length:
            return ngram_hashes(words[start:end], max(end - start, 1)).view(np.int64)
        ordered = np.sort(shingles[start : end - length + 1])
        return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]

    return list(map(get_distinct_shingles, offsets[:-1].tolist(), offsets[1:].tolist()))


def _find_common_shingles(
    docs: DataFrame, text_bytes: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted high-frequency shingles found in a sample, and their levels.

    These hot keys are not counted, so they cannot skew a single task. Any column order gives the
    same matches, so sampling only affects how the work is distributed.
    """

    def emit_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch({"shingle": np.concatenate(shingle_sets)})

    sample = docs.sample(
        min(_SAMPLED_SHARE, _MAX_SAMPLED_BYTES / max(text_bytes, 1)), seed=0
    )
    counts = (
        map_batches(sample, emit_shingles, pa.schema({"shingle": pa.int64()}))
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_COUNT)
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return counts["shingle"].to_numpy(), _COMMON + _bit_length(
        counts["count"].to_numpy()
    )


def _bit_length(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.uint8)


def _build_entries(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    common_shingles: np.ndarray,
    common_levels: np.ndarray,
) -> _Entries:
    shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    common_indices = pc.index_in(shingles, pa.array(common_shingles))
    levels = (
        pa.array(common_levels).take(common_indices).fill_null(_UNCOUNTED).to_numpy()
    )
    row_starts = lengths_to_offsets(sizes)[:-1]
    return _Entries(
        np.repeat(batch["doc_id"].to_numpy(), sizes + 1),
        np.insert(shingles, row_starts, sizes),
        np.insert(levels, row_starts, _ROW_SIZE),
    )


def _count_shingles(blocks: int, column_block: pa.Table) -> pa.Table:
    """Assign levels in a column block, drop singleton shingles and repartition by document id."""
    entries = _Entries.unpack(column_block)
    uncounted = np.flatnonzero(entries.levels == _UNCOUNTED)
    uncounted = uncounted[np.argsort(entries.shingles[uncounted])]
    _, counts = runs(entries.shingles[uncounted])
    levels = entries.levels.copy()
    levels[uncounted] = np.repeat(
        np.where(counts > 1, _bit_length(counts), _UNCOUNTED), counts
    )
    retained_entries = entries._replace(levels=levels).take(
        np.flatnonzero(levels != _UNCOUNTED)
    )
    return pa.table(retained_entries.pack(retained_entries.doc_ids, blocks))


def _assemble_rows(similarity: SimilarityConfig, row_block: pa.Table) -> pa.Table:
    entries = _Entries.unpack(row_block)
    entries = entries.take(np.argsort(entries.doc_ids, kind="stable"))
    starts, counts = runs(entries.doc_ids)
    sizes = entries.shingles[entries.levels == _ROW_SIZE]

    def build_row(start: int, count: int, size: int) -> tuple:
        doc_id = entries.doc_ids[start]
        if not size or count - 1 < similarity.least_overlap(size):
            return doc_id, size, doc_id.tobytes(), None, None
        _, shingles, levels = (values[start : start + count] for values in entries)
        order = np.lexsort((shingles, levels))[1:]
        shingles, levels = shingles[order], levels[order]
        fingerprint = xxhash.xxh3_128_digest(shingles, seed=size)
        blocking_key = shingles[np.searchsorted(levels, levels[len(levels) // 2])]
        return doc_id, size, fingerprint, blocking_key, shingles.tobytes()

    rows = map(build_row, starts.tolist(), counts.tolist(), sizes.tolist())
    return pa.table(rows_to_batch(rows, _INCIDENCE_ROW_SCHEMA))
