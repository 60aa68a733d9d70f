"""Detect benchmark passages in documents by approximate matching with a q-gram filter.

An edit changes at most q of a passage's q-grams and shifts the later ones by at most one position.
By the q-gram lemma, a match of m characters with k edits therefore shares at least m + 1 - q(k + 1)
q-grams with the passage, all within k + 1 adjacent diagonals. Shared q-grams are counted per item
in overlapping diagonal bands, and only passages that reach this threshold within a band are
aligned. Passages may start at any offset in the item. The filter has no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from waypost.llm.corpus import deduplicate_by_id
from waypost.llm.tasks import map_batches, split_batches
from waypost.llm.words import as_strings, code_points, folding_table
from waypost.workspace import materialize

_TEXT_BYTES_PER_BATCH = 1 << 17
_HITS_PER_STEP = 1 << 20
_PASSAGES_PER_STEP = 1 << 13
_SENTINEL_CHAR = 0xFFFFFFFF
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "start", "end", "edits"], pa.int64())
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds, applied after case folding and collapsing word separators.

    A passage is any substring of an item with at least ``passage_chars`` characters; a shorter item
    is a single passage. A passage has leaked if a document contains it within an edit distance of
    ``edit_percent`` percent of its length. Items shorter than ``min_chars`` are ignored.
    """

    passage_chars: int = 50
    edit_percent: int = 7
    q: int = 10
    min_chars: int = 30

    def __post_init__(self) -> None:
        if self.q < 1 or not 1 <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q-grams and min_chars must be positive, and fit into a passage"
            )
        if (
            self.shared_grams(np.arange(self.min_chars, self.lengths()[-1] + 1)).min()
            < 1
        ):
            raise ValueError(
                "the edit budget must leave every passage at least one whole q-gram"
            )

    def lengths(self) -> list[int]:
        """Return the passage lengths to check; every leak contains a match of one of these lengths.

        A match of at least twice the minimum length has a half that is within the edit budget.
        Below that, only the shortest length for each number of allowed edits needs checking.
        """
        longer_lengths = range(self.passage_chars + 1, 2 * self.passage_chars)
        return [
            self.passage_chars,
            *(n for n in longer_lengths if self.edits(n) > self.edits(n - 1)),
        ]

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edits(length) + 1)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id, contaminated, leaks`` for each document in ``docs`` (``doc_id, text``).

    ``leaks`` has one entry per ``benchmark`` item (``item_id, text``) found in the document: the
    code point range ``start`` to ``end`` covering its matched passages, accurate to within the edit
    budget, and the minimum ``edits`` among them. The benchmark is broadcast in blocks of about
    ``block_chars``, and the corpus is scanned once per block.

    Null and empty texts never match, and long texts are not truncated. Documents are deduplicated
    with `deduplicate_by_id`; items with the same id, including null, are reported together. Extra
    columns are ignored. Empty ``docs`` gives an empty result; an empty benchmark flags nothing.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    leak = F.struct("item_id", "start", "end", "edits")
    matches_by_doc = _find_leaks(docs, benchmark, rule, block_chars).groupBy("doc_id")
    leaks = matches_by_doc.agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    docs = deduplicate_by_id(docs)
    leaks = _find_leaks(docs.select("doc_id", "text"), benchmark, rule, block_chars)
    return docs.join(materialize(leaks.select("doc_id")), "doc_id", "left_anti")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    block_matches = []
    for block in _blocks(materialize(items), block_chars):
        index = docs.sparkSession.sparkContext.broadcast(_PassageIndex(block, rule))
        block_matches.append(
            materialize(
                map_batches(docs, partial(_search_batches, index), _MATCH_SCHEMA)
            )
        )
        index.destroy()
    by_item = reduce(DataFrame.union, block_matches).groupBy("doc_id", "item_id")
    return by_item.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )


def _blocks(items: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Collect items one block at a time, so no process holds a large benchmark in memory at once."""
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block_id in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()


class _NormalizedTexts:
    """Concatenated lowercase texts, with each run of word separators collapsed to a single 0."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        raw_chars, self._text_starts = code_points(as_strings(texts))
        folded_chars = folding_table(digits=True).take(raw_chars)
        keep_mask = folded_chars != 0
        keep_mask[1:] |= folded_chars[:-1] != 0
        self._origins = np.flatnonzero(keep_mask)
        self.characters = folded_chars.take(self._origins)
        offsets = np.searchsorted(self._origins, self._text_starts)
        self.starts = offsets[:-1]
        self.ends = np.maximum(offsets[1:] - 1, offsets[:-1])

    def grams(self, q: int) -> np.ndarray:
        return ngram_hashes(self.characters.astype(np.uint64), q)

    def original(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalized ``positions`` to offsets within the original texts at ``text_idx``."""
        clipped = np.clip(positions, self.starts[text_idx], self.ends[text_idx] - 1)
        return self._origins[clipped] - self._text_starts[text_idx]


class _PassageIndex:
    """Inverted index from q-gram to item and offset, for one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        normalized = _NormalizedTexts(items["text"])
        item_idx = np.flatnonzero(normalized.ends - normalized.starts >= rule.min_chars)
        self.rule = rule
        self.characters = normalized.characters
        self.item_ids = items["item_id"].combine_chunks().take(item_idx)
        self.starts = normalized.starts[item_idx]
        self.sizes = (normalized.ends - normalized.starts)[item_idx]
        # One row per passage length and one column per item.
        self.lengths = np.minimum.outer(rule.lengths(), self.sizes)
        self.needed = rule.shared_grams(self.lengths).min(axis=0)
        max_length = rule.lengths()[-1]
        self.longest_match = max_length + rule.edits(max_length)
        # Bands are twice as wide as this stride, so every match fits entirely within some band.
        self.band_step = rule.edits(max_length) + 1

        gram_counts = self.sizes - rule.q + 1
        grams = normalized.grams(rule.q)[concat_ranges(self.starts, gram_counts)]
        order = np.argsort(grams)
        run_starts, self.hit_counts = runs(grams[order])
        self.grams = grams[order[run_starts]]
        self.first_hits = run_starts
        self.items = lengths_to_parent_indices(gram_counts)[order].astype(np.int32)
        self.places = concat_ranges(0, gram_counts)[order].astype(np.int32)
        self._shift = 64 - (32 * len(self.grams) + 1).bit_length()
        self._present = np.zeros(1 << 64 - self._shift, bool)
        self._present[self.grams >> self._shift] = True

    def shared_positions(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of indexed q-grams in regions dense enough for a match."""
        positions = np.flatnonzero(
            self._present.take((grams >> self._shift).view(np.int64))
        )
        min_hits = int(self.needed.min())
        max_span = self.longest_match - self.rule.q
        window_ends = positions[min_hits - 1 :]
        dense_starts = np.flatnonzero(
            window_ends - positions[: len(window_ends)] <= max_span
        )
        coverage_deltas = np.zeros(len(positions) + 1, np.int32)
        coverage_deltas[dense_starts] += 1
        coverage_deltas[dense_starts + min_hits] -= 1
        positions = positions[np.cumsum(coverage_deltas[:-1]) > 0]
        gram_ids = np.searchsorted(self.grams, grams[positions]) % len(self.grams)
        is_indexed = self.grams[gram_ids] == grams[positions]
        return positions[is_indexed], gram_ids[is_indexed]


def _search_batches(
    index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    passage_index: _PassageIndex = index.value
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        if not len(passage_index.sizes):
            continue
        normalized = _NormalizedTexts(batch["text"])
        for hits in _banded_hits(passage_index, normalized):
            for candidates in _find_candidate_passages(passage_index, *hits):
                text_idx, item_idx, starts, ends, edits = _verify_candidates(
                    passage_index, normalized, candidates
                )
                columns = [
                    batch["doc_id"].take(text_idx),
                    passage_index.item_ids.take(item_idx),
                    normalized.original(text_idx, starts),
                    normalized.original(text_idx, ends - 1) + 1,
                    edits,
                ]
                if len(text_idx):
                    yield pa.record_batch(columns, schema=_MATCH_SCHEMA)


def _banded_hits(
    index: _PassageIndex, normalized: _NormalizedTexts
) -> Iterator[np.ndarray]:
    """Yield shared q-grams as sorted arrays of text index, item index, band and item offset.

    Each hit belongs to two bands. Bands with too few hits for any passage of the item are dropped.
    """
    positions, gram_ids = index.shared_positions(normalized.grams(index.rule.q))
    counts = index.hit_counts[gram_ids]
    for chunk_start, chunk_size in zip(
        *runs(lengths_to_offsets(counts)[:-1] // _HITS_PER_STEP)
    ):
        # Overlap chunks by the maximum match length so that no match is lost at a boundary.
        chunk = slice(chunk_start, chunk_start + chunk_size + index.longest_match)
        hits = np.tile(
            concat_ranges(index.first_hits[gram_ids[chunk]], counts[chunk]), 2
        )
        hit_positions = np.tile(np.repeat(positions[chunk], counts[chunk]), 2)
        item_idx = index.items[hits]
        item_offsets = index.places[hits]
        bands = (hit_positions - item_offsets) // index.band_step
        bands[: len(bands) // 2] -= 1
        group_keys = bands * len(index.sizes) + item_idx
        _, group_idx, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        selected = np.flatnonzero(group_sizes[group_idx] >= index.needed[item_idx])
        text_idx = (
            np.searchsorted(normalized.starts, hit_positions[selected], "right") - 1
        )
        keys = np.stack(
            [text_idx, item_idx[selected], bands[selected], item_offsets[selected]]
        )
        yield keys[:, np.lexsort(keys[::-1])]


def _find_candidate_passages(
    index: _PassageIndex,
    text_idx: np.ndarray,
    item_idx: np.ndarray,
    bands: np.ndarray,
    item_offsets: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the passages that meet the q-gram lemma's threshold.

    Each array holds text index, item index, offset, length and lowest diagonal. To avoid
    duplicates, a passage is generated only from its first hit in each band.
    """
    group_starts, group_sizes = runs(text_idx, item_idx, bands)
    after_previous_hit = np.roll(item_offsets, 1) + 1
    after_previous_hit[group_starts] = 0
    lengths = index.lengths[:, item_idx]
    last_required_hit = (
        np.arange(len(item_offsets)) + index.rule.shared_grams(lengths) - 1
    )
    min_covering_offsets = (
        item_offsets.take(last_required_hit, mode="clip") + index.rule.q - lengths
    )
    min_offsets = np.maximum(after_previous_hit, min_covering_offsets)
    counts = np.minimum(item_offsets, index.sizes[item_idx] - lengths) - min_offsets + 1
    is_feasible = (counts > 0) & (
        last_required_hit < np.repeat(group_starts + group_sizes, group_sizes)
    )
    hits = np.nonzero(is_feasible)[1]
    lengths, min_offsets, counts = (
        lengths[is_feasible],
        min_offsets[is_feasible],
        counts[is_feasible],
    )
    for chunk_start, chunk_size in zip(
        *runs(lengths_to_offsets(counts)[:-1] // _PASSAGES_PER_STEP)
    ):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        hit_idx, passage_lengths = (
            np.repeat(values[chunk], counts[chunk]) for values in (hits, lengths)
        )
        offsets = concat_ranges(min_offsets[chunk], counts[chunk])
        yield np.stack(
            [
                text_idx[hit_idx],
                item_idx[hit_idx],
                offsets,
                passage_lengths,
                bands[hit_idx] * index.band_step + offsets,
            ]
        )


def _verify_candidates(
    index: _PassageIndex, normalized: _NormalizedTexts, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Align the candidates and aggregate those within the edit budget by text and item.

    Returns arrays of text index, item index, minimum start, maximum end and minimum edit distance.
    """
    text_idx, item_idx, offsets, lengths, min_diagonals = candidates
    edits, ends = _align_banded(
        index,
        normalized,
        text_idx,
        index.starts[item_idx] + offsets,
        lengths,
        min_diagonals,
    )
    matches = np.flatnonzero(edits <= index.rule.edits(lengths))
    matches = matches[np.lexsort([item_idx[matches], text_idx[matches]])]
    group_starts, _ = runs(text_idx[matches], item_idx[matches])
    return (
        text_idx[matches[group_starts]],
        item_idx[matches[group_starts]],
        np.minimum.reduceat((ends - lengths)[matches], group_starts),
        np.maximum.reduceat(ends[matches], group_starts),
        np.minimum.reduceat(edits[matches], group_starts),
    )


def _align_banded(
    index: _PassageIndex,
    normalized: _NormalizedTexts,
    text_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_diagonals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's banded edit distance and the end position of its best alignment.

    Vectorized across bands, one passage character per step. The cost matrix has a row per diagonal.
    """
    band_width = 2 * index.band_step
    max_length = int(lengths.max())
    positions = min_diagonals + np.arange(max_length + band_width)[:, None]
    in_bounds = (positions >= normalized.starts[text_idx]) & (
        positions < normalized.ends[text_idx]
    )
    text_chars = np.where(
        in_bounds, normalized.characters.take(positions, mode="clip"), _SENTINEL_CHAR
    )
    passage_chars = index.characters.take(
        starts + np.arange(max_length)[:, None], mode="clip"
    )
    gaps = [1 << power for power in range((band_width - 1).bit_length())]
    last_rows = set(np.unique(lengths - 1).tolist())
    costs = final_costs = np.zeros(
        (band_width, len(min_diagonals)), np.min_scalar_type(max_length + band_width)
    )
    for row in range(max_length):
        next_costs = costs + (text_chars[row : row + band_width] != passage_chars[row])
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        for gap in gaps:
            np.minimum(next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:])
        costs = next_costs
        if row in last_rows:
            final_costs = np.where(row < lengths, costs, final_costs)
    return final_costs.min(axis=0).astype(
        np.int64
    ), min_diagonals + lengths + final_costs.argmin(axis=0)
