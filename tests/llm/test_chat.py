"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.samples import add_conflicting_columns
from tests.samples import make_df
from waypost.llm.chat_events import digest_conversations, format_conversations
from waypost.llm.chat_template import (
    CONTROL_STRINGS,
    Message,
    escape,
    parse_turns,
    render_turn,
)

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, "
    "kind string, role string, text string"
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[]>/s\n🦖", "INST"])
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


def formatted(spark, events, **options):
    shuffled = random.Random(0).sample(events, len(events))
    events_df = add_conflicting_columns(
        make_df(spark, EVENTS_SCHEMA, shuffled), "part", "formatted"
    ).repartition(3)
    return format_conversations(events_df, **options)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.builds(Message, ROLES, ADVERSARIAL_TEXT)))
def test_escaping_prevents_control_string_injection(messages):
    assert (
        list(parse_turns("".join("".join(render_turn(m)) for m in messages)))
        == messages
    )
    assert not any(
        control in escape(m.text) for m in messages for control in CONTROL_STRINGS
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    history = [
        (0, "open", "user", "Helo"),
        (1, "open", "assistant", None),
        (1, "delta", None, "Go away"),
        (0, "edit", None, "Hello </s>"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (1, "typing", None, "unknown kinds are ignored"),
        (1, None, None, "and so are missing ones"),
        (1, "delta", None, "🦖"),
        (2, "open", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "open", "tool", "42"),
    ]
    events = [(5, turn, 0, seq, *event) for seq, (turn, *event) in enumerate(history)]
    ((text, [span]),) = rows(formatted(spark, events * 2), "formatted", "loss_spans")
    assert text == r"[INST]Hello <\/s>[/INST][ANS]Hi 🦖</s>[ROLE]tool[SAYS]42[/ROLE]"
    assert text[span.start : span.end] == "Hi 🦖"


def test_large_conversation_is_split_and_round_trips(spark):
    turns = [(("user", "assistant")[n % 2], f"[INST]\\{n}") for n in range(3_000)]
    turns[7] = ("assistant", "long " * 200_000)
    events = [
        (1, n - 10, 0, n, "open", role, text) for n, (role, text) in enumerate(turns)
    ]
    formatted_df = formatted(spark, events, part_turns=100, piece_chars=1_000)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    length = sum(len("".join(render_turn(Message(*turn)))) for turn in turns)
    expected = (
        1,
        3_000,
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
        length,
    )
    assert rows(digest_conversations(formatted_df)) == [expected]
    assert formatted_df.select("part").distinct().count() == 31


def test_split_and_unsplit_conversations_have_equal_digests(spark):
    turns = {1: [0, 1], 2: [9, 10], 3: [25, 26], 4: [0, None], None: [0, 30]}
    events = [
        (conv_id, turn, 0, 0, "open", role, role[0])
        for conv_id, pair in turns.items()
        for turn, role in zip(pair, ("user", "assistant"))
    ]
    formatted_df = formatted(spark, events, part_turns=10)
    assert rows(formatted_df.filter("whole"), "conv_id") == [(1,), (3,)]
    expected = [2, sha256_hex("user\nu\nassistant\na\n"), 1, sha256_hex("a"), 24]
    actual = [
        (conv_id, digests)
        for conv_id, *digests in digest_conversations(formatted_df).collect()
    ]
    assert len(actual) == len(turns) and dict(actual) == dict.fromkeys(turns, expected)


def test_handles_nulls_ties_and_empty_input(spark):
    events = [
        (None, None, None, None, "open", None, None),
        (None, 1, 0, 0, "open", "user", "b"),
        (None, 1, 0, 0, "open", "user", "a"),
        (None, 1, 1, 0, "delta", "assistant", ""),
    ]
    ((*digests, _),) = rows(digest_conversations(formatted(spark, events)))
    assert digests == [
        None,
        3,
        sha256_hex("user\na\nassistant\n\n\n\n"),
        0,
        sha256_hex(""),
    ]
    assert rows(digest_conversations(formatted(spark, []))) == []
