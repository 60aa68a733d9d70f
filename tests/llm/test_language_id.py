import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.samples import make_texts_df, add_conflicting_columns
from tests.samples import make_df
from waypost.llm import jobs, language_id
from waypost.llm.arrays import ngram_hashes
from waypost.llm.corpus import read_corpus_table
from waypost.llm.language_id import (
    CharNgramHasher,
    predict_languages,
    train_language_model,
)


def train_test_model(spark, examples, **options):
    train_df = add_conflicting_columns(
        make_df(spark, "text string, lang string", examples), "feature"
    )
    return train_language_model(train_df, **options)


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = jobs.document_languages(spark, data_dir).filter("held_out")
    held_out_df = predictions_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    results = rows(held_out_df, "lang", "lang_pred", "score")
    assert 250 < len(results) < 420
    assert sum(lang == lang_pred for lang, lang_pred, _ in results) > 0.97 * len(
        results
    )
    assert all(0 <= score <= 1 for *_, score in results)


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    examples = [
        ("Aab, ab!", "x"),
        ("ab b", "x"),
        ("ab b", "x"),
        ("bb a É", "y"),
        ("a", None),
    ]
    hasher = CharNgramHasher(orders=(1, 2, 3), bits=20)

    def extract_ngrams(text):
        padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        return [
            padded[i : i + n] for n in hasher.orders for i in range(len(padded) - n + 1)
        ]

    def joint_likelihood(text, language):
        class_texts = [example for example, label in examples if label == language]
        counts = Counter(
            gram for example in class_texts for gram in extract_ngrams(example)
        )
        total = counts.total() + 0.1 * 2**hasher.bits
        return len(class_texts) * math.prod(
            (counts[gram] + 0.1) / total for gram in extract_ngrams(text)
        )

    texts = ["a", "bb", "é 1 b", "ba"]
    predictions_df = predict_languages(
        make_texts_df(spark, texts), train_test_model(spark, examples, grams=hasher)
    )
    for text, lang_pred, score in rows(predictions_df, "text", "lang_pred", "score"):
        likelihoods = {language: joint_likelihood(text, language) for language in "xy"}
        assert lang_pred == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[lang_pred] / sum(likelihoods.values()), rel=1e-4
        )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    model = train_test_model(
        spark, [("aaa", "x"), ("bbb", "y"), (None, "z"), ("123", "x")]
    )
    long_text = "aaa " * 50_000 + "bbb " * 100_000
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🦖"),
        (4, long_text),
        (None, "AAA"),
        (None, "AAA"),
    ]
    predictions_df = predict_languages(
        add_conflicting_columns(make_texts_df(spark, texts), "score", "lang"), model
    )
    assert [row[:2] for row in rows(predictions_df, "doc_id", "lang_pred")] == [
        *[(None, "x")] * 2,
        *((doc_id, "und") for doc_id in (1, 2, 3)),
        (4, "y"),
    ]
    assert (
        rows(predictions_df.filter("lang_pred = 'und'"), "score", "lang")
        == [(0.0, "clutter")] * 3
    )


def test_handles_ties_and_empty_tables(spark):
    docs = make_texts_df(spark, ["same"])
    tied_model = train_test_model(spark, [("same", "b"), ("same", "a")])
    assert rows(predict_languages(docs, tied_model), "lang_pred", "score") == [
        ("a", 0.5)
    ]
    assert rows(
        predict_languages(docs, train_test_model(spark, [])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert rows(predict_languages(make_texts_df(spark, []), tied_model)) == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer feature bits"):
        train_test_model(
            spark, [("a", lang) for lang in "xyz"], grams=CharNgramHasher(bits=24)
        )


@pytest.mark.parametrize("orders", [(1, 2, 3, 4), (2, 3, 7), (4, 1, 1)])
@pytest.mark.parametrize("bits", [3, 17, 30])
def test_batch_counts_match_per_text_hashing(orders, bits):
    edge_cases = [None, "", "a", "12 ?!", "Ab, ab é", "Ab, ab é", "日本語", None]
    for texts in (edge_cases, edge_cases[:2], edge_cases[2:3], []):
        expected = Counter()
        for row, text in enumerate(texts):
            words = re.findall(r"[^\W\d_]+", (text or "").lower())
            code_points = np.array(
                [*map(ord, "\0".join(["", *words, ""]) if words else "")], np.uint64
            )
            for order in orders:
                expected.update(
                    (row, int(h) >> 64 - bits) for h in ngram_hashes(code_points, order)
                )
        actual = CharNgramHasher(orders, bits).count(pa.array(texts, pa.string()))
        assert list(zip(*actual)) == sorted(
            (*key, count) for key, count in expected.items()
        )


def test_training_aggregates_by_language_without_per_text_counts(monkeypatch):
    hasher = CharNgramHasher()
    batch = pa.record_batch(
        {"text": ["ab ab", None, "b", "ab ab", "", "1"], "lang": [*"yxxyzz"]}
    )
    expected = Counter()
    for row, feature, count in zip(*hasher.count(batch["text"])):
        expected["xyz".index(batch["lang"][row].as_py()), feature] += count
    monkeypatch.delattr(CharNgramHasher, "count")
    totals = pa.Table.from_batches(
        language_id._count_features(hasher, [*"xyz"], [batch])
    )
    actual = sorted(zip(*totals.to_pydict().values()))
    assert actual == sorted((*key, count) for key, count in expected.items())
