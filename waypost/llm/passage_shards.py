"""Partition text segments into shards so that identical word windows are co-located.

A window's anchor (its minimizer) is the minimum hash of its short word n-grams, so identical
windows have the same anchor. Adjacent windows usually share an anchor and are shuffled together as
one segment. A segment whose anchor is unique in the corpus cannot contain a duplicate and is
filtered out.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    ngram_hashes,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    sliding_minimum,
)
from waypost.llm.corpus import compute_num_groups
from waypost.llm.tasks import map_batches, rows_to_batch, split_batches
from waypost.llm.words import as_bytes, hash_words
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace

_TEXT_BYTES_PER_BATCH = 1 << 20
_ANCHOR_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "words": pa.binary(),
    }
)


def build_sharded_segments(
    docs_df: DataFrame, window: int, shard_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Materialize ``shard, doc_id, start, words`` segments that cover every repeated window.

    Each window belongs to one segment, and identical windows are assigned to the same shard. The
    distinct segments in a shard total roughly ``shard_words`` words.
    """
    anchors_df = scratch.store(
        map_batches(
            docs_df, lambda batches: _compute_anchors(batches, window), _ANCHOR_SCHEMA
        )
    )
    repeated_anchors_df = scratch.store(
        anchors_df.groupBy("anchor").count().filter(F.col("count") > 1)
    )
    segments_per_shard = max(shard_words // (2 * window), 1)
    num_segments = repeated_anchors_df.agg(F.sum("count")).first()[0] or 0
    router = _ShardRouter(
        window,
        segments_per_shard,
        compute_num_groups(docs_df.sparkSession, num_segments, segments_per_shard),
    )
    candidates_df = (
        lookup(anchors_df, repeated_anchors_df, ["anchor"], "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "windows", "anchor", "count")).alias(
                "segments"
            )
        )
    )
    candidates_df = scratch.store(candidates_df)
    scratch.release(anchors_df, repeated_anchors_df)
    return scratch.replace(
        candidates_df,
        map_batches(docs_df.join(candidates_df, "doc_id"), router.cut, _SEGMENT_SCHEMA),
    )


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = -(-window // 3)
    ngrams_per_window = window - ngram_size + 1
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        word_hashes, offsets = hash_words(as_bytes(batch["text"]))
        ngrams = ngram_hashes(word_hashes, ngram_size).view(np.int64)
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        positions = concat_ranges(offsets[:-1], window_counts)
        doc_indices = lengths_to_parent_indices(window_counts)
        anchors = sliding_minimum(ngrams, ngrams_per_window)[positions]
        # Start a new segment each time the anchor recurs, so repeats within a document are counted.
        occurrence_ids = np.cumsum(ngrams[positions + ngrams_per_window - 1] == anchors)
        run_starts, run_lengths = runs(doc_indices, anchors, occurrence_ids)
        starts = positions[run_starts] - offsets[doc_indices[run_starts]]
        doc_ids = batch["doc_id"].take(doc_indices[run_starts])
        yield pa.record_batch(
            [anchors[run_starts], doc_ids, starts, run_lengths], schema=_ANCHOR_SCHEMA
        )


@dataclass(frozen=True)
class _ShardRouter:
    window: int
    per_shard: int
    shards: int

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            yield rows_to_batch(self._segments(batch), _SEGMENT_SCHEMA)

    def _segments(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        doc_words = [text.split() for text in as_bytes(batch["text"])]
        doc_indices = lengths_to_parent_indices(
            batch["segments"].value_lengths().to_numpy()
        ).tolist()
        fields = (
            field.to_numpy().tolist() for field in batch["segments"].flatten().flatten()
        )
        for doc_index, start, num_windows, anchor, anchor_count in zip(
            doc_indices, *fields
        ):
            doc_id = doc_ids[doc_index]
            words = doc_words[doc_index]
            if anchor_count <= self.per_shard:
                text = b" ".join(words[start : start + num_windows + self.window - 1])
                yield anchor % self.shards, doc_id, start, text
                continue
            # A hot anchor would skew its shard, so route each window by its content hash instead.
            for position in range(start, start + num_windows):
                text = b" ".join(words[position : position + self.window])
                yield xxhash.xxh3_64_intdigest(
                    text
                ) % self.shards, doc_id, position, text
