import random

import pytest

from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    add_conflicting_columns,
    words_of,
)
from waypost.llm.passage_shards import build_sharded_segments
from waypost.llm.repeated_passages import find_repeated_spans, remove_repeated_passages
from waypost.workspace import ScratchSpace


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def make_repeated_passage_corpus():
    """Build a corpus of overlapping excerpts, a frequent passage, periodic texts and edge cases."""
    rng = random.Random(0)
    source_words = random_text(rng, 200).split()
    hot_passage = random_text(rng, 30)
    long_text = random_text(rng, 20_000)

    def random_excerpt():
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randint(1, 60)]
        )

    texts = [
        *(
            f"{random_excerpt()} {random_text(rng, rng.randint(0, 9))} {random_excerpt()}"
            for _ in range(80)
        ),
        *(
            f"{random_text(rng, rng.randint(0, 30))} {hot_passage} {random_text(rng, 5)}"
            for _ in range(120)
        ),
        *(" ".join(rng.choices("ab", k=400)) for _ in range(10)),
        *(
            f"{random_text(rng, period)} " * 25
            for period in (1, 2, 3, 7, 13, 14, 15, 19, 20, 21)
        ),
        *(long_text, f"start {long_text}", "z " * 20, "y " * 21, hot_passage.upper()),
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("window", "shard_words"), [(20, 100_000), (20, 2_000), (1, 5_000)]
)
def test_matches_reference_substring_dedup(spark, window, shard_words):
    texts = make_repeated_passage_corpus()
    docs_df = make_texts_df(spark, texts).repartition(3)
    deduped_df = remove_repeated_passages(docs_df, window, shard_words)
    actual = rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    expected = list(reference_substring_dedup(texts, window))
    assert [(*row[:3], words_of(row[3])) for row in actual] == expected
    assert all(
        text == texts[doc_id] for doc_id, _, n_removed, text in actual if not n_removed
    )


def test_preserves_whitespace_and_extra_columns(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ty a b c\n\nz "),
        (3, " a b  c q"),
        (None, "x y a"),
    ]
    docs_df = add_conflicting_columns(
        make_texts_df(spark, texts), "removed_spans", "n_words", "shard"
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert rows(deduped_df, "doc_id", "text", "n_words", "removed_spans", "shard") == [
        (1, "a b c", 3, [], "clutter"),
        (2, "x\ty\n\nz ", 6, [(2, 5)], "clutter"),
        (3, "q", 4, [(0, 3)], "clutter"),
    ]


def test_repeated_span_references_first_occurrence(spark):
    docs_df = make_texts_df(spark, [(9, "a b c"), (-1, "x y a b c")])
    assert rows(find_repeated_spans(docs_df, 3, 1_000)) == [(9, 0, 3, -1, 2)]


def test_phrase_in_every_document_does_not_skew_shards(spark):
    rng = random.Random(0)
    hot_phrase = random_text(rng, 17)
    docs_df = make_texts_df(
        spark,
        [
            f"{random_text(rng, 3)} {hot_phrase} {random_text(rng, 3)}"
            for _ in range(2_000)
        ],
    )
    with ScratchSpace() as scratch:
        segments_df = build_sharded_segments(docs_df, 20, 4_000, scratch)
        shard_sizes = [
            size for (size,) in rows(segments_df.groupBy("shard").count(), "count")
        ]
    assert max(shard_sizes) < 400 < 4_000 < sum(shard_sizes)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_texts_df(spark, []))) == []
