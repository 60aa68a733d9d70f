"""Tests for cleaning and parsing detail lines. Malformed lines are synthetic."""

import csv
import random

from pyspark.sql import functions as F

from tests.awkward import TEXT_FRAGMENTS
from tests.compare import evaluate, rows
from tests.samples import at, table
from waypost.functions import records
from waypost.functions.display import display_name
from waypost.plans import details


def make_lines_df(spark, lines):
    return table(
        spark, "detail_lines", [(1, "AL", n, line) for n, line in enumerate(lines)]
    )


def random_lines(count):
    rng = random.Random(0)
    fragments = [fragment for fragment in TEXT_FRAGMENTS if fragment not in "\r\n"] + [
        '"',
        "|",
    ] * 5
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def test_cleanup_repairs_lines(spark):
    expected = {
        '"u"|"  Giant   Egg "|" 1 Main St "': '"u"|"Giant Egg"|"1 Main St"',
        "https://x.example/1::Tin Man::2 Oak Rd": '"https://x.example/1"|"Tin Man"|"2 Oak Rd"',
        '"u"|"<a href="/al">Elm</a>: Big Chair"|"a"': '"u"|"Big Chair"|"a"',
        '"u"|": Tin Man"|""': '"u"|": Tin Man"|""',
        '"u"|"The "Big" Egg"|"a"': '"u"|"The Big Egg"|"a"',
        '"u"|"A|B"|"a"': '"u"|"A"|"B"',
        "lonely": '"lonely"|"lonely"|"lonely"',
        "u|n": '"u"|"n"|""',
        "": '""|""|""',
        "u:::n::a": '"u"|":n"|"a"',
        'u|x:":y|a': '"u"|"x::y"|"a"',
        "u|\ta\tb|c": '"u"|"a b"|"c"',
        "a>:u|n\u00a0|a>:c\r": '"a>:u"|"n\u00a0"|"a>:c\r"',
    }
    cleaned_df = details.clean_lines(make_lines_df(spark, expected))
    assert rows(cleaned_df, "line_no", "line") == list(enumerate(expected.values()))


def test_clean_field_is_idempotent(spark):
    def is_idempotent(value):
        return records.clean_field(records.clean_field(value)) == records.clean_field(
            value
        )

    assert all(evaluate(spark, is_idempotent, random_lines(2_000)).values())


def test_cleanup_report_counts_lines_changed_by_second_pass(spark):
    report_df = details.cleanup_report(
        make_lines_df(spark, ['u|x:":y|a', '"u"|"n"|"a"', "u::n"])
    )
    count_columns = (
        "lines",
        "changed",
        "legacy",
        "too_few",
        "too_many",
        "no_address",
        "unstable",
    )
    assert rows(report_df, *count_columns) == [(3, 2, 1, 1, 0, 1, 1)]


def test_parse_lines_matches_csv_reader(spark):
    lines = [
        '"u"|"A|B"|"a"',
        "u|n|a|extra",
        "u|n",
        "",
        '"open|x',
        "u|n|a\r",
        *random_lines(3_000),
    ]
    expected = []
    for line_no, line in enumerate(lines):
        fields = next(csv.reader([line], delimiter="|"))
        expected.append((1, "AL", line_no, *(fields + [""] * 3)[:3], len(fields)))
    assert rows(details.parse_lines(make_lines_df(spark, lines))) == expected


def test_long_quoted_field_is_not_truncated(spark):
    parsed_df = details.parse_lines(
        make_lines_df(spark, ['u|"' + 'a""|' * 200_000 + '"|end'])
    )
    assert rows(parsed_df, "name", "address") == [('a"|' * 200_000, "end")]


def test_types_are_formatted_as_list_string(spark):
    expected = {
        ("museum", "park"): "['museum', 'park']",
        (): "[]",
        (None,): "[]",
        None: None,
    }
    expected |= {("",): "['']", ("it's", None): "['it's']"}
    assert evaluate(spark, records.types_text, expected, "array<string>") == expected


def test_deduplication_keeps_latest_record_and_all_records_without_url(spark):
    record_rows = [
        (1, "AL", 1, "u", "first", "a", at(2)),
        (1, "AL", 2, "u", "", None, at(2)),
        (1, "AL", 3, "u", "older", "a", at(1)),
        (1, "AK", 4, "u", "elsewhere", "a", at(1)),
        *(
            (1, "AL", line_no, url, "n", "a", at(1))
            for line_no, url in [(5, ""), (6, ""), (7, None)]
        ),
    ]
    deduped_df = details.dedupe_records(table(spark, "detail_records", record_rows))
    assert rows(deduped_df, "line_no", "copies") == [
        (2, 3),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
    ]


def test_display_name_normalizes_html_and_unicode(spark):
    cases = {
        ": <em>Egg</em>&nbsp;&amp;  Zoo ": "Egg & Zoo",
        "A</h1><h1>B": "A B",
        "Shop <3 > 2": "Shop <3 > 2",
        "&amp;amp; &lt;b&gt;": "&amp; <b>",
        "&#39;&#x2019;&#X41;&#0000000066;&#129430;": "'\u2019AB🦖",
        "&apos; &amp &#0; &#xD800; &#1114112; &#99999999999;": None,
        "&#150;": "\u0096",
        "Cafe\u0301 Cafe&#769;": "Caf\u00e9 Caf\u00e9",
        "\u2003: &#58;\u0085 a: \u2028": "a:",
        '"Tiny"\u200b\u001f YAK': None,
        None: "",
    }
    expected = {
        name: name if normalized is None else normalized
        for name, normalized in cases.items()
    }
    assert evaluate(spark, display_name, cases) == expected


def test_format_line_does_not_escape_quotes_or_delimiters(spark):
    formatted = evaluate(
        spark, lambda name: records.format_line(F.lit("u"), name, F.lit("")), ['"a|b ']
    )
    assert list(formatted.values()) == ['"u"|""a|b "|""']
