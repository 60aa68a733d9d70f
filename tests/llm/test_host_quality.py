import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import get_query_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    add_conflicting_columns,
    words_of,
)
from tests.samples import make_df
from waypost.llm.host_quality import (
    drop_low_quality,
    fit_prior,
    evaluate_document_quality,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_docs_with_source(spark, pairs):
    records = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return make_df(spark, "doc_id bigint, text string, source string", records)


def reference_text_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "<é>",
        "🦖",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        random_text(rng, 200_000),
        "spam " * 50_000,
    ]
    quality_df = evaluate_document_quality(
        make_docs_with_source(spark, [(text, "host") for text in texts])
    )
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_text_counts(text)) for n, text in enumerate(texts)
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    texts = [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
    quality_df = evaluate_document_quality(
        make_docs_with_source(spark, [(text, None) for text in texts])
    )
    assert rows(quality_df, "doc_id", "base_failed", "kept", "host_failure_rate") == [
        (0, True, False, None),
        (1, False, True, None),
        (2, False, True, None),
        (3, True, False, None),
    ]


def test_drops_large_low_quality_host_but_keeps_small_one(spark):
    rng = random.Random(0)
    host_counts = {
        "farm": (30, 70),
        "tiny": (1, 2),
        **{f"fine{n}": (45, 5) for n in range(30)},
    }
    pairs = [
        (text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [random_text(rng, 60)] * n_good
        + [random_text(rng, 60).replace(" ", "$$ ")] * n_bad
    ]
    quality_df = evaluate_document_quality(make_docs_with_source(spark, pairs))
    host_results = rows(
        quality_df.select("domain", "kept", "host_failure_rate").distinct()
    )
    rates = {host: rate for host, _, rate in host_results}
    assert [host for host, kept, _ in host_results if not kept] == ["farm"]
    assert 0.1 < rates["fine0"] < rates["tiny"] < 0.4 < 0.6 < rates["farm"] < 0.7
    assert not re.search("Python|Arrow", get_query_plan(quality_df))


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts_df = make_df(
        spark, "documents bigint, failures bigint", zip(doc_counts, failures)
    )
    assert fit_prior(hosts_df) == pytest.approx((3, 12), rel=0.1)


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    good_text = random_text(random.Random(0), 60)
    records = [
        (1, good_text, "a"),
        (1, good_text, "a"),
        (2, None, "a"),
        (3, good_text, "a"),
        (None, good_text, "a"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, source string", records)
    docs = add_conflicting_columns(docs, "kept", "domain", "n_words")
    filtered_df = drop_low_quality(docs)
    assert (filtered_df.columns, rows(filtered_df, "doc_id")) == (
        docs.columns,
        [(1,), (3,)],
    )
    assert rows(evaluate_document_quality(make_docs_with_source(spark, []))) == []
