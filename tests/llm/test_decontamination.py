"""Tests for decontamination. All benchmark items, documents and corrupted quotes are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    make_texts_df,
    add_conflicting_columns,
)
from waypost.llm.decontamination import LeakRule, drop_contaminated, flag_contaminated


def fold(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def min_edits_by_length(item, text):
    """Yield (length, minimum edit distance) for substrings of ``item`` matched within ``text``.

    Computes the full dynamic programming tables, with no pruning.
    """
    text_codes = np.array(list(map(ord, text)))
    columns = np.arange(len(text) + 1, dtype=np.int16)
    item_codes = np.array(list(map(ord, item)))
    costs = np.zeros((len(item) + 1, len(text) + 1), np.int16)
    for length in range(1, len(item) + 1):
        prev_costs = costs[:-1]
        next_costs = prev_costs + 1
        mismatches = text_codes != item_codes[length - 1 :, None]
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], prev_costs[:, :-1] + mismatches
        )
        costs = np.minimum.accumulate(next_costs - columns, axis=1) + columns
        yield length, costs.min()


def brute_force_leaks(texts, items, rule):
    for doc_id, text in enumerate(map(fold, texts)):
        for item_id, item in enumerate(map(fold, items)):
            min_length = max(min(len(item), rule.passage_chars), rule.min_chars)
            for length, edits in min_edits_by_length(item, text):
                if edits > rule.edits(len(item)):
                    break
                if length >= min_length and edits <= rule.edits(length):
                    yield doc_id, item_id, edits
                    break


def collect_leaks(spark, texts, items, rule):
    benchmark_df = make_corpus_df(spark, "benchmark", enumerate(items))
    flagged = flag_contaminated(
        make_texts_df(spark, texts), benchmark_df, rule
    ).collect()
    return sorted(
        (row.doc_id, leak.item_id, leak.edits) for row in flagged for leak in row.leaks
    )


def random_unspaced_text(seed, length):
    return random_text(random.Random(seed), length).replace(" ", "")[:length]


def inject_typos(text, positions):
    return "".join("q" if pos in positions else char for pos, char in enumerate(text))


@pytest.mark.parametrize(
    ("rule", "block_chars"), [(LeakRule(), 1 << 19), (LeakRule(50, 15, 4, 20), 300)]
)
def test_leaks_match_brute_force_alignment(spark, rule, block_chars):
    rng = random.Random(0)
    items = [
        *(random_text(rng, count) for count in (2, 6, 10, 17, 25)),
        "ab " * 20,
        None,
        "",
    ]

    def corrupt(text):
        chars = list(text[rng.choice([0, 0, 30]) :])
        for _ in range(rng.randint(0, len(chars) // 6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "q", "É", ", "])
        return rng.choice([str, str.upper])("".join(chars))

    def make_filler():
        return random_text(rng, rng.choice([0, 8]))

    texts = [
        f"{make_filler()}{corrupt(rng.choice(items[:6]))} {make_filler()}"
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, items[2][:30], items[2][30:]]
    benchmark_df = make_corpus_df(spark, "benchmark", enumerate(items))
    flagged = flag_contaminated(
        make_texts_df(spark, texts), benchmark_df, rule, block_chars
    ).collect()
    actual = sorted(
        (row.doc_id, leak.item_id, leak.edits) for row in flagged for leak in row.leaks
    )
    assert actual == list(brute_force_leaks(texts, items, rule))
    assert len(flagged) == len(texts)
    assert 40 < sum(row.contaminated for row in flagged) < 140


@pytest.mark.parametrize(
    ("rule", "length"), [(LeakRule(), 50), (LeakRule(passage_chars=100), 100)]
)
def test_detects_partial_quote_at_every_offset(spark, rule, length):
    item = random_unspaced_text(3, 160)
    max_edits = rule.edits(length)
    quotes = [item[start : start + length] for start in range(len(item) - length + 1)]
    positions = range(9, length, 11)
    texts = [
        inject_typos(quote, positions[:count])
        for count in (max_edits, max_edits + 1)
        for quote in quotes
    ]
    actual = collect_leaks(spark, texts, [item], rule)
    assert actual == [(doc_id, 0, max_edits) for doc_id in range(len(quotes))]
    assert actual == list(brute_force_leaks(texts, [item], rule))


def test_edit_budget_scales_with_quote_length(spark):
    item = random_unspaced_text(4, 160)
    texts = [inject_typos(item[13 : 13 + length], range(26, 30)) for length in (57, 58)]
    assert collect_leaks(spark, texts, [item], LeakRule()) == [(1, 0, 4)]


def test_detects_insertions_before_first_shared_qgram_on_every_diagonal(spark):
    item = random_unspaced_text(5, 50)
    texts = [f"{'x' * offset}{item[:8]}qqq{item[8:]}" for offset in range(64)]
    assert collect_leaks(spark, texts, [item], LeakRule()) == [
        (n, 0, 3) for n in range(64)
    ]


def test_locates_leak_at_end_of_long_text(spark):
    rng = random.Random(1)
    item = random_text(rng, 40)
    prefix = f"🦖 …  {random_text(rng, 100_000)} "
    benchmark_df = make_corpus_df(spark, "benchmark", [(None, item), (None, item)])
    ((_, _, [leak]),) = rows(
        flag_contaminated(make_texts_df(spark, [prefix + item]), benchmark_df)
    )
    assert (leak.item_id, leak.end, leak.edits) == (None, len(prefix + item), 0)
    assert abs(leak.start - len(prefix)) <= 7


def test_keeps_clean_documents_and_preserves_columns(spark):
    item = random_text(random.Random(2), 20)
    texts = [(1, item), (2, "clean"), (2, "clean"), (3, None), (None, "no id")]
    docs = add_conflicting_columns(
        make_texts_df(spark, texts), "contaminated", "leaks", "item_id"
    )
    benchmark_df = add_conflicting_columns(
        make_corpus_df(spark, "benchmark", [(1, item)]), "doc_id"
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, rows(clean_df, "doc_id")) == (docs.columns, [(2,), (3,)])


def test_handles_empty_tables(spark):
    empty_df, single_item_df = (
        make_corpus_df(spark, "benchmark", items)
        for items in ([], [(1, "an item " * 9)])
    )
    assert rows(flag_contaminated(make_texts_df(spark, ["text"]), empty_df)) == [
        (0, False, [])
    ]
    assert rows(flag_contaminated(make_texts_df(spark, []), single_item_df)) == []


def test_rejects_edit_budget_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        LeakRule(edit_percent=20)
