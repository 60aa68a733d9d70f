"""Property-based tests for invariants that hold for any input. Malformed text is synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import HTML_FRAGMENTS, TEXT_FRAGMENTS
from tests.compare import rows
from tests.samples import BASE_URL, at, make_candidate, response, table
from waypost.model import RECORD_FIELDS, RECORD_KEYS
from waypost.plans import answers, details, pages, places

# Each example runs several Spark jobs, so use few examples with many rows each.
fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)

texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + HTML_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)
addresses = st.sampled_from(["a", "b", "c", " ", ""])
response_strategy = st.sampled_from(
    [None, "", "[]", response(make_candidate()), response(make_candidate(counties=()))]
)


def many(element_strategy):
    return st.lists(element_strategy, min_size=20, max_size=40)


@fast_settings
@given(lines=many(texts))
def test_cleaned_lines_round_trip_through_parser(spark, lines):
    lines_df = table(
        spark, "detail_lines", [(1, "AL", *line) for line in enumerate(lines)]
    )
    cleaned_df = details.clean_lines(lines_df)
    fields = rows(cleaned_df, "line_no", *RECORD_FIELDS)
    assert len(fields) == len(lines)
    assert rows(details.parse_lines(cleaned_df), "line_no", *RECORD_FIELDS) == fields


@fast_settings
@given(
    paths=many(st.sampled_from("abc")),
    fetches=many(st.tuples(st.sampled_from("ab"), texts)),
)
def test_refetches_never_add_or_remove_a_record(spark, paths, fetches):
    entries_df = table(
        spark, "saved_listings", [(1, "AL", *entry) for entry in enumerate(paths)]
    )
    sites_df = table(spark, "guide_sites", [(1, BASE_URL)])
    crawl_rows = [
        (n, 1, BASE_URL + path, at(), 200, None, html)
        for n, (path, html) in enumerate(fetches)
    ]
    fields_df = pages.page_fields(table(spark, "crawl_pages", crawl_rows * 2))
    records_df = details.build_entry_records(
        entries_df.join(sites_df, "site_id"), fields_df
    )
    assert rows(records_df, *RECORD_KEYS) == rows(entries_df, *RECORD_KEYS)


@fast_settings
@given(
    asked=many(st.none() | addresses),
    calls=many(st.tuples(addresses, response_strategy)),
    carry_forward=st.booleans(),
)
def test_each_record_has_exactly_one_outcome_regardless_of_partitioning(
    spark, asked, calls, carry_forward
):
    record_rows = [
        (n % 2, "AL", n * 5_000, "u", "n", address, at())
        for n, address in enumerate(asked)
    ]
    records_df = table(spark, "detail_records", record_rows)
    lookup_rows = [
        (lookup_id, address, at(), body)
        for lookup_id, (address, body) in enumerate(calls)
    ]
    lookups_df = table(spark, "geocode_responses", lookup_rows)

    def resolve(num_partitions):
        answers_df = answers.current_answers(lookups_df.repartition(num_partitions))
        return places.resolve_records(
            records_df.repartition(num_partitions), answers_df, carry_forward
        )

    baseline_df = resolve(1)
    output_keys = rows(places.places(baseline_df), *RECORD_KEYS) + rows(
        places.rejects(baseline_df), *RECORD_KEYS
    )
    assert sorted(output_keys) == rows(records_df, *RECORD_KEYS)
    assert rows(resolve(7)) == rows(baseline_df)
