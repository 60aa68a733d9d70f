"""Tests for main text extraction. All sites and pages, including malformed ones, are synthetic."""

import random
import re
from html import unescape

import pytest

from tests.compare import rows
from tests.llm.random_sites import generate_random_site
from tests.llm.samples import make_corpus_df, random_text, add_conflicting_columns
from waypost.llm import jobs
from waypost.llm.corpus import read_corpus_table
from waypost.llm.html_blocks import parse_page
from waypost.llm.main_text import extract_main_text, infer_host_wrappers
from waypost.llm.wrappers import infer_wrapper

# Layouts with semantic tags or class names, so extraction works from a single page.
NAMED_LAYOUTS = [
    "<html><head><title>{title}</title><script>a='</p><p>x'</script><style>p{{}}</style></head>"
    "<body><header><h1>The Site</h1><p>{motto}</p></header><nav>{menu}</nav><main><article>"
    "<header><h1>{title}</h1></header>{lead}<div class='ad'>{noise}</div>{rest}<form>{noise}</form>"
    "<section id='comments'>{comments}</section></article><aside>{noise}</aside></main>"
    "<footer>{noise}</footer><!-- <p>{noise}</p> --></body></html>",
    "<body class='has-sidebar'><form id=page><div class='cookie-notice'>{noise}</div>"
    "<div id='topNav'>{menu}</div><div class='post'><h1>{title}</h1><div class='entry'>{lead}"
    "<p class='sponsored'>{noise}</p>{rest}</div></div><div class=sidebar>{noise}</div></form>",
    "<div class='wrap with-sidebar'><article class='post comments-open'><h1>{title}</h1>{lead}"
    "{rest}<div><h3>12 Comments</h3>{comments}</div></article></div>"
    "<div role=contentinfo>{motto}</div>",
]
# Layouts without semantic markup, so the template must be inferred by aligning several pages.
ANONYMOUS_LAYOUTS = [
    "<div class=a>{menu}</div><div class=b><p>{motto}</p></div><div class=c><div class=d>"
    "<h1>{title}</h1>{lead}<div class=e><p>{motto}</p></div>{rest}</div><div class=f>{noise}</div>"
    "<div class=g>{comments}</div></div><div class=h>{motto}</div>",
    "<table><tr><td>{motto}<tr><td>{menu}<td><h1>{title}</h1>{lead}{rest}<td>{motto}</table>",
    "<div>{menu}</div><div>{motto}</div><div><h1>{title}</h1>{lead}{rest}</div><div>{motto}!</div>",
    "<body>{menu}<h3>{motto}</h3><h1>{title}</h1>{lead}{rest}<hr><address>{motto}</address></body>",
]


def extract_texts(spark, pages, **options):
    pages_df = make_corpus_df(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        text
        for _, text in rows(extract_main_text(pages_df, **options), "page_id", "text")
    ]


def site(layout, num_pages):
    """Yield (HTML, expected main text) pairs for random pages with the given layout."""
    rng = random.Random(layout)
    motto = random_text(rng, 40)
    for _ in range(num_pages):
        title, *blocks = (
            random_text(rng, n) for n in [4, *rng.choices([9, 60], k=rng.randint(2, 7))]
        )
        links = (
            f"<li><a href='/'>{random_text(rng, 2)}</a>"
            for _ in range(rng.randint(2, 6))
        )
        comments = (
            f"<div class=z><h4>{random_text(rng, 1)}</h4><p>{random_text(rng, 30)}</p></div>"
            for _ in range(rng.randint(0, 12))
        )
        html = layout.format(
            title=title,
            lead=f"<p>{blocks[0]}</p>",
            rest="".join(f"<p>{block}</p>" for block in blocks[1:]),
            menu=f"<ul>{''.join(links)}</ul>",
            comments="".join(comments),
            motto=motto,
            noise=random_text(rng, 6),
        )
        yield html, "\n\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("layouts", "count", "cohort_bytes"),
    [
        (NAMED_LAYOUTS, 1, 2 << 20),
        (NAMED_LAYOUTS + ANONYMOUS_LAYOUTS, 3, 2 << 20),
        (NAMED_LAYOUTS + ANONYMOUS_LAYOUTS, 120, 100_000),
    ],
)
def test_extracts_full_article_without_boilerplate(spark, layouts, count, cohort_bytes):
    cases = [
        (f"http://site{site_id}.example/", *page)
        for site_id, layout in enumerate(layouts)
        for page in site(layout, count)
    ]
    actual = extract_texts(
        spark, [case[:2] for case in cases], cohort_bytes=cohort_bytes
    )
    assert actual == [case[2] for case in cases]


@pytest.mark.parametrize("style", ["tags", "names", "nothing"])
def test_extracts_articles_from_random_layouts(spark, style):
    cases = [
        (f"http://{n}/", *page)
        for n in range(100, 140)
        for page in generate_random_site(n, style, 6)
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_supports_multiple_layouts_per_host(spark):
    cases = [
        page
        for layout in NAMED_LAYOUTS + ANONYMOUS_LAYOUTS
        for page in site(layout, 12)
    ]
    actual = extract_texts(
        spark, [("http://mixed.example/", html) for html, _ in cases]
    )
    assert actual == [text for _, text in cases]


@pytest.mark.parametrize(
    ("cohort_bytes", "n_notices"), [(10_000, 1), (10_000, 3), (200, 1)]
)
def test_removes_notices_from_rare_layout_in_any_cohort(spark, cohort_bytes, n_notices):
    rng = random.Random(0)
    notices = [random_text(rng, 40) for _ in range(n_notices)]
    cases = list(site(NAMED_LAYOUTS[0], 100))
    for i in range(6):
        title = random_text(rng, 4)
        body = random_text(rng, 60)
        notice = notices[i % n_notices]
        html = f"<div class=u><h1>{title}</h1><p>{body}</p></div><div class=v><p>{notice}</p></div>"
        cases.append((html, f"{title}\n\n{body}"))
    pages = [("http://big.example/", html) for html, _ in cases]
    assert extract_texts(spark, pages, cohort_bytes=cohort_bytes) == [
        text for _, text in cases
    ]


def test_keeps_paragraph_shared_by_articles_in_different_cohorts(spark):
    rng = random.Random(1)
    bodies = [random_text(rng, 60) for _ in range(10)]
    articles = [(random_text(rng, 4), body) for body in [*bodies, bodies[0]]]
    template = "<div class=u><h1>{}</h1><p>{}</p></div>"
    pages = [("http://big.example/", template.format(*article)) for article in articles]
    assert extract_texts(spark, pages, cohort_bytes=10) == [
        "\n\n".join(article) for article in articles
    ]


def test_infers_text_slots_and_optional_and_repeated_elements():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl><ul><li>x<li>y</ul>",
        "<h1>Books</h1><p class=new>New!</p><dl><dt>C<dd>3</dl><ul></ul>",
    ]
    heading, banner, definitions, items = map(
        str, infer_wrapper(map(parse_page, pages)).parts
    )
    assert (heading, banner) == ("<h1>Books</h1>", "(<p.new>#text</p>)?")
    assert definitions == "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    assert items == "<ul>(<li>#text</li>)*</ul>"


def test_splits_large_host_into_cohorts(spark):
    pages = [(n, "http://big.example/", f"<p>{n}</p>") for n in range(1_000)]
    wrappers = rows(
        infer_host_wrappers(make_corpus_df(spark, "pages", pages), cohort_bytes=100_000)
    )
    assert {wrapper for *_, wrapper in wrappers} == {"<p>#text</p>"}
    assert (
        sum(count for _, count, _ in wrappers)
        == 1_000
        > 4 * max(count for _, count, _ in wrappers)
    )


def test_handles_malformed_and_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        f"a&#{'9' * 5_000};b": "a\ufffdb",
        "just text < 3 &amp;lt; &#233;&eacute;": "just text < 3 &lt; éé",
        "<P title='a>b'>in<B>line</B> \n\t<a href=x>link</a><br>on<br> <br>next<p>last<b": (
            "inline link on\n\nnext\n\nlast"
        ),
        "<p>seen<span hidden>not</span><button>no</button> too<script>unclosed <p>x": "seen too",
        "<div>" * 5_000 + "deep" + "</div>" * 9_000: "deep",
        "<article>" + "<p>many" * 30_000: "\n\n".join(["many"] * 30_000),
    }
    pages = [(f"http://{i}.example", html) for i, html in enumerate(cases)]
    assert extract_texts(spark, pages) == list(cases.values())


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    template = "<p class=ad>Buy {}</p><article><h1>Title</h1><div class=body>The same story.</div>"
    actual = extract_texts(
        spark, [("http://a.example/", template.format(i)) for i in range(4)]
    )
    assert actual == ["Title\n\nThe same story."] * 4


def test_handles_nulls_ties_conflicting_columns_and_empty_input(spark):
    pages = [(None, None, "<article>one</article><article>two</article>")] * 2
    pages_df = add_conflicting_columns(
        make_corpus_df(spark, "pages", pages), "host", "text", "cohort"
    )
    assert rows(extract_main_text(pages_df)) == [(None, None, "one")] * 2
    assert extract_texts(spark, []) == []


def test_sample_pages_match_regex_reference(spark, data_root):
    def extract_with_regex(html):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    data_dir = f"{data_root}/sf0.01"
    pages = rows(read_corpus_table(spark, data_dir, "pages"))
    expected = [
        (*page[:2], text, len(text))
        for page in pages
        for text in [extract_with_regex(page[2])]
    ]
    assert rows(jobs.page_main_texts(spark, data_dir)) == expected
