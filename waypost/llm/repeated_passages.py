"""Remove repeated passages using sharded Aho-Corasick automata.

Each shard first uses exact word comparison to verify which passages repeat and where each first
occurs. Those passages are compiled into an automaton, and the corpus is streamed through the
automata to locate every occurrence. A text segment is routed only to the shard that could match it,
so total work is linear in the corpus size regardless of the number of shards. Identical segments
are deduplicated before matching, so even a passage found in a third of all documents does not skew
its shard.
"""

from functools import partial
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from waypost.llm.corpus import deduplicate_by_id
from waypost.llm.passage_shards import build_sharded_segments
from waypost.llm.tasks import WIDE_ROW_OPTIONS, add_columns, map_groups, rows_to_batch
from waypost.llm.words import as_bytes, word_bounds
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace, materialize

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_MATCH_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "segment": pa.int64(),
        "offset": pa.int32(),
        "length": pa.int32(),
        "first_doc_id": pa.int64(),
        "first_start": pa.int32(),
    }
)
_TRIMMED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)
# Each word is encoded as one character for the automata, starting above the surrogate range.
_FIRST_SYMBOL_CODE_POINT = 0xE000


class _RepeatedPassages(NamedTuple):
    """Repeated passages encoded as automaton patterns, with the first occurrence of each."""

    patterns: list[str]
    first_doc_ids: np.ndarray
    first_starts: np.ndarray


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 20, shard_words: int = 100_000
) -> DataFrame:
    """Remove every word covered by a ``window``-word span that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower position in the same one.
    Words are compared exactly, and windows are evaluated on the original input. ``text`` is replaced
    by the remaining text with its whitespace preserved, and ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive) are added. ``shard_words`` bounds
    the size of each automaton and does not affect the result.

    Null text stays null and has zero words; text without repeats is unchanged regardless of its
    length. Document IDs are handled by `deduplicate_by_id`. Other columns pass through unless they
    share a name with an output column, and empty input returns an empty result.
    """
    docs_df = deduplicate_by_id(docs_df)
    spans_df = (
        find_repeated_spans(docs_df.select("doc_id", "text"), window, shard_words)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("removed_spans"))
    )
    annotated_df = docs_df.drop("removed_spans").join(spans_df, "doc_id", "left")
    return add_columns(
        annotated_df, ["text", "removed_spans"], _trim_batch, _TRIMMED_SCHEMA
    )


def find_repeated_spans(docs_df: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return each repeat's ``doc_id, start, end`` and its original's ``first_doc_id, first_start``.

    Spans may overlap. ``docs_df`` must have a unique ``doc_id`` column and a ``text`` column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with ScratchSpace(WIDE_ROW_OPTIONS) as scratch:
        segments_df = build_sharded_segments(docs_df, window, shard_words, scratch)
        segment_key = F.xxhash64("words").alias("segment")
        distinct_df = (
            segments_df.groupBy("words", "shard")
            .agg(
                F.min(F.struct("doc_id", "start")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("shard", segment_key, "words", "first.*", "copies")
        )
        matches_df = scratch.store(
            map_groups(
                distinct_df, ["shard"], partial(_search_shard, window), _MATCH_SCHEMA
            )
        )
        locations_df = segments_df.select("shard", segment_key, "doc_id", "start")
        occurrences_df = (
            lookup(locations_df, matches_df, ["shard", "segment"], "inner")
            .withColumn("start", F.col("start") + F.col("offset"))
            .withColumn("end", F.col("start") + F.col("length"))
            .filter("doc_id != first_doc_id OR start != first_start")
            .select("doc_id", "start", "end", "first_doc_id", "first_start")
        )
        return materialize(occurrences_df)


def _search_shard(window: int, shard: pa.Table) -> pa.Table:
    """Locate a shard's repeated passages within its distinct segments."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    word_lists = pc.split_pattern(shard["words"].combine_chunks(), " ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    symbols = (word_ids + _FIRST_SYMBOL_CODE_POINT).astype("<u4")
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    passages = _verify_repeated_passages(shard, symbols, offsets, window)
    if not passages.patterns:
        return _MATCH_SCHEMA.empty_table()
    segment_indices, match_offsets, lengths, pattern_ids = _find_pattern_matches(
        passages.patterns, symbols, offsets
    )
    key_columns = shard.select(["shard", "segment"]).take(segment_indices).columns
    first_occurrences = (
        passages.first_doc_ids[pattern_ids],
        passages.first_starts[pattern_ids],
    )
    return pa.table(
        [*key_columns, match_offsets, lengths, *first_occurrences], schema=_MATCH_SCHEMA
    )


def _verify_repeated_passages(
    shard: pa.Table, symbols: np.ndarray, offsets: np.ndarray, window: int
) -> _RepeatedPassages:
    """Return the repeated passages in a shard whose segments are sorted by first occurrence.

    A passage is a run of repeated windows whose first occurrences are also consecutive. The whole
    passage therefore appears at that location, and anywhere else all of its windows are duplicates.
    """
    window_counts = np.diff(offsets) - window + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    segment_indices = lengths_to_parent_indices(window_counts)
    window_ids = _assign_window_ids(symbols, positions, window)
    first_indices = np.unique(window_ids, return_index=True)[1][window_ids]
    first_doc_ids = shard["doc_id"].to_numpy()[segment_indices[first_indices]]
    first_starts = concat_ranges(shard["start"].to_numpy(), window_counts)[
        first_indices
    ]

    repeated = np.flatnonzero(
        np.bincount(window_ids, shard["copies"].to_numpy()[segment_indices])[window_ids]
        > 1
    )
    ranks = np.arange(len(repeated))
    run_starts, run_lengths = runs(
        segment_indices[repeated],
        positions[repeated] - ranks,
        first_doc_ids[repeated],
        first_starts[repeated] - ranks,
    )
    unique_runs = np.unique(
        first_indices[repeated[run_starts]] * (window + 1) + run_lengths,
        return_index=True,
    )[1]
    run_starts = repeated[run_starts[unique_runs]]
    lengths = run_lengths[unique_runs] + window - 1
    symbol_text = _decode_symbols(symbols)
    starts = positions[run_starts].tolist()
    patterns = [
        symbol_text[start : start + length]
        for start, length in zip(starts, lengths.tolist())
    ]
    return _RepeatedPassages(
        patterns, first_doc_ids[run_starts], first_starts[run_starts]
    )


def _assign_window_ids(
    symbols: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return an ID for the window at each position. IDs match if and only if all words match."""
    window_symbols = np.lib.stride_tricks.sliding_window_view(symbols, window)[
        positions
    ]
    window_type = pa.binary(window * symbols.itemsize)
    windows = pa.Array.from_buffers(
        window_type, len(positions), [None, pa.py_buffer(window_symbols.ravel())]
    )
    return windows.dictionary_encode().indices.to_numpy()


def _find_pattern_matches(
    patterns: list[str], symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment index, offset, length and pattern ID of each maximal automaton match."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    # Insert a zero sentinel after each segment so matches cannot cross segment boundaries.
    stream = np.insert(symbols, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    matches = chain.from_iterable(automaton.iter(_decode_symbols(stream)))
    inclusive_ends, pattern_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
    lengths = np.array([len(pattern) for pattern in patterns])[pattern_ids]
    starts = inclusive_ends + 1 - lengths
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    maximal = _maximal_span_indices(starts, inclusive_ends)
    return (
        segment_indices[maximal],
        (starts - offsets[segment_indices])[maximal],
        lengths[maximal],
        pattern_ids[maximal],
    )


def _decode_symbols(symbols: np.ndarray) -> str:
    return symbols.tobytes().decode("utf-32-le")


def _maximal_span_indices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of spans not contained in any other span, ordered by start."""
    order = np.lexsort((-ends, starts))
    return order[runs(np.maximum.accumulate(ends[order]))[0]]


def _trim_batch(texts: pa.Array, spans: pa.ListArray) -> pa.RecordBatch:
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = (
        (
            _remove_spans(text, starts[lo:hi], ends[lo:hi])
            if is_valid
            else (None, 0, 0, [])
        )
        for text, is_valid, lo, hi in zip(
            as_bytes(texts), texts.is_valid().to_pylist(), offsets, offsets[1:]
        )
    )
    return rows_to_batch(rows, _TRIMMED_SCHEMA)


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Remove word spans along with the whitespace preceding each one."""
    word_starts, word_ends = word_bounds(text)
    if not len(starts):
        return text.decode(errors="replace"), len(word_starts), 0, []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)].tolist()
    ends = ends[np.append(has_gap, True)].tolist()
    chunks, position = [], 0
    for start, end in zip(starts, ends):
        chunks.append(text[position : word_ends[start - 1]] if start else b"")
        position = word_ends[end - 1]
    trimmed_text = b"".join([*chunks, text[position:]])
    trimmed_text = trimmed_text if starts[0] else trimmed_text.lstrip()
    n_removed = sum(ends) - sum(starts)
    return (
        trimmed_text.decode(errors="replace"),
        len(word_starts),
        n_removed,
        list(zip(starts, ends)),
    )
