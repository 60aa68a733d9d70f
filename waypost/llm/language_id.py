"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    ngram_hashes,
    extend_ngram_hashes,
    lengths_to_parent_indices,
    runs,
)
from waypost.llm.tasks import add_columns, map_batches, split_batches
from waypost.llm.words import as_strings, code_points, folding_table

UNDETERMINED = "und"
# Upper bound on languages * features, because the model is collected to the driver and broadcast.
MAX_MODEL_CELLS = 1 << 25
_CELLS_PER_CHUNK = 1 << 22
_TEXT_BYTES_PER_BATCH = 1 << 17
_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "feature": pa.int32(), "count": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash character n-grams of the given ``orders`` into ``2 ** bits`` features.

    Text is first normalized to lowercase letters, with one separator around and between words.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 17

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-feature matrix in COO form (rows, features, counts), sorted by row."""
        cells = np.concatenate(
            list(self.cells(texts, np.arange(len(texts)), len(texts)))
        )
        cells.sort()
        starts, counts = runs(cells)
        distinct = cells.take(starts).astype(np.int64)
        num_valid = np.searchsorted(distinct, len(texts) << self.bits)
        return (
            distinct[:num_valid] >> self.bits,
            distinct[:num_valid] & (1 << self.bits) - 1,
            counts[:num_valid],
        )

    def cells(
        self, texts: pa.Array, rows: np.ndarray, sentinel_row: int
    ) -> Iterator[np.ndarray]:
        """Yield, for each order, the n-grams' indices into a flattened row-by-feature matrix.

        ``rows`` gives the matrix row of each text. N-grams that cross a text boundary go to
        ``sentinel_row``, which must be the last row.
        """
        letters, offsets = _normalize_letters(texts)
        cell_dtype = np.uint32 if sentinel_row << self.bits < 1 << 32 else np.uint64
        row_starts = (rows.astype(cell_dtype) << self.bits).take(
            lengths_to_parent_indices(np.diff(offsets))
        )
        for order, hashes in self._hashes(letters):
            cells = (hashes >> 64 - self.bits).astype(cell_dtype)
            cells += row_starts[: len(cells)]
            boundary_idx = offsets[:, None] - np.arange(1, order)
            cells[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(cells))]] = (
                sentinel_row << self.bits
            )
            yield cells

    def _hashes(self, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        previous_order, hashes = None, None
        for order in self.orders:
            if previous_order == order - 1:
                hashes = extend_ngram_hashes(hashes, letters, order)
            else:
                hashes = ngram_hashes(letters, order)
            previous_order = order
            yield order, hashes


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the letters of all texts, with a 0 around and between words, and per-text offsets."""
    codepoints, offsets = code_points([f" {text}" for text in as_strings(texts)])
    letters = folding_table(digits=False).take(codepoints)
    keep_mask = letters != 0
    has_letter = np.logical_or.reduceat(keep_mask, offsets[:-1])
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = has_letter
    positions = np.flatnonzero(keep_mask)
    return letters.take(positions).astype(np.uint64), np.searchsorted(
        positions, offsets
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted ``languages``, their log priors, and a feature-by-language log-likelihood matrix."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def predict(self, texts: pa.Array) -> pa.RecordBatch:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows, features, counts = self.grams.count(texts)
        if self.languages and len(rows):
            starts, _ = runs(rows)
            log_joint = self.log_priors + self._sum_chances(starts, features, counts)
            predictions[rows[starts]] = log_joint.argmax(axis=1)
            scores[rows[starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=1)[:, None]
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.record_batch(
            [labels.take(predictions), scores], schema=_PREDICTION_SCHEMA
        )

    def _sum_chances(
        self, row_starts: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Multiply the sparse counts by the log-likelihoods, in language chunks to bound memory."""
        chunk_size = max(_CELLS_PER_CHUNK // len(features), 1)
        weights = counts.astype(np.float32)[:, None]
        sums = []
        for start in range(0, len(self.languages), chunk_size):
            terms = (
                self.log_chances[:, start : start + chunk_size].take(features, axis=0)
                * weights
            )
            sums.append(np.add.reduceat(terms, row_starts, dtype=np.float64))
        return np.hstack(sums)


def train_language_model(
    docs: DataFrame, grams: CharNgramHasher = CharNgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` label, including duplicate rows.

    Each task pre-aggregates its counts before the shuffle, so a dominant language causes no skew.
    """
    labelled = docs.select("text", "lang").dropna()
    max_languages = MAX_MODEL_CELLS >> grams.bits
    docs_per_language = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer feature bits than {grams.bits}"
        )
    languages = sorted(docs_per_language)
    totals = (
        map_batches(labelled, partial(_count_features, grams, languages), _COUNT_SCHEMA)
        .groupBy("feature", "language")
        .agg(F.sum("count"))
        .toArrow()
    )
    features, language_ids, counts = (column.to_numpy() for column in totals.columns)
    smoothed_counts = np.full((1 << grams.bits, len(languages)), float(smoothing))
    smoothed_counts[features, language_ids] += counts
    log_likelihoods = np.log(smoothed_counts / smoothed_counts.sum(axis=0)).astype(
        np.float32
    )
    doc_counts = np.array([docs_per_language[language] for language in languages])
    return LanguageModel(
        grams, languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each ``text``'s most likely language, ``lang_pred``, and its probability, ``score``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model was trained
    on no rows. Ties go to the first language in code point order. Texts are never truncated and all
    rows are kept, including duplicates. Other columns pass through unless an output column has the
    same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        ["text"],
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def _count_features(
    grams: CharNgramHasher, languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    language_to_id = {language: index for index, language in enumerate(languages)}
    totals = np.zeros((len(languages) + 1, 1 << grams.bits), np.int64)
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        rows = np.array([language_to_id[label] for label in batch["lang"].to_pylist()])
        for cells in grams.cells(batch["text"], rows, len(languages)):
            np.add.at(totals.ravel(), cells, 1)
    for language_id, counts in enumerate(totals[:-1]):
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            [np.full(len(features), language_id), features, counts[features]],
            schema=_COUNT_SCHEMA,
        )
