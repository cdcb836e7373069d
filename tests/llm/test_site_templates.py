"""Test main text extraction from web pages. All pages are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.html_outline import Outline
from rollbook.llm.site_templates import extract_main_text
from tests.helpers import collect_rows
from tests.llm.made_up import generate_text, table


def collect_extracted_text(spark, rows):
    return collect_rows(
        extract_main_text(
            table(spark, rows, "page_id bigint, url string, html string")
        ),
        "page_id",
        "text",
    )


def test_removes_per_host_boilerplate_without_markup_hints(spark, either_plan):
    rng = random.Random(1)
    articles = [generate_text(rng, 40) for _ in range(12)]
    template = "<div class=a{0}><div>Welcome</div><div>Offer {1}</div></div>"
    template += "<div><p>{2}<p>Tell a friend</div><div>Imprint</div>"
    rows = [
        (
            page_id,
            f"https://One.example/{page_id}",
            template.format(page_id, page_id % 2, article),
        )
        for page_id, article in enumerate(articles)
    ]
    rows.append((12, "https://two.example/", "<div>Imprint</div><p>Tell a friend"))
    assert collect_extracted_text(spark, rows) == Counter(
        [*enumerate(articles), (12, "Imprint Tell a friend")]
    )


def test_preserves_text_of_duplicates_near_duplicates_and_quotations(spark):
    rng = random.Random(2)
    article = generate_text(rng, 60)
    quote = generate_text(rng, 8)
    pages = [("copies", [article])] * 6 + [
        ("versions", [article, f"version {i}"]) for i in range(6)
    ]
    pages += [
        ("quotes", [generate_text(rng, 30), *[quote] * (i % 2)]) for i in range(12)
    ]
    rows = [
        (page_id, f"http://{host}.example/", f"<article><p>{'<p>'.join(paragraphs)}")
        for page_id, (host, paragraphs) in enumerate(pages)
    ]
    assert collect_extracted_text(spark, rows) == Counter(
        (page_id, " ".join(paragraphs)) for page_id, (_, paragraphs) in enumerate(pages)
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "", None),
        (None, "http://x/", ""),
        *[(3, "http://x/", "<div>b")] * 5,
    ]
    rows.append((4, "http://x/", "<div>" * 30_000 + "deep " * 100_000))
    expected = [
        (1, "a"),
        (2, ""),
        (None, ""),
        *[(3, "b")] * 5,
        (4, ("deep " * 100_000).strip()),
    ]
    assert collect_extracted_text(spark, rows) == Counter(expected)
    assert collect_extracted_text(spark, []) == {}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>no -->Yes',
            "Yes",
        ),
        (
            "<h1> A\n b</h1><p>un<b>bro</b>ken<br>line<P>1 &lt; 2 &amp;amp; &#233; < 3",
            "A b unbroken line 1 < 2 &amp; é < 3",
        ),
        ('<p title="a > b">x</p></span></div><p>cut <a href="', "x cut"),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            '<div class="top-ad">a</div><div class="has-sidebar">x</div><div id=comments><p>c</div>',
            "x",
        ),
        ('<p>a<span class="ad"><span>b</span>c</span> d<p hidden>e', "a d"),
        (
            "<div>outside</div><article><header><h1>T</h1></header><p>x</p><aside>a</aside></article>",
            "T x",
        ),
        (
            '<form><main>x<section class="comments"><article>c</article></section></main></form>',
            "x",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>More</a></ul><p>See <a href=/>this</a> too.",
            "See this too.",
        ),
    ],
)
def test_extracts_main_text_from_markup(html, text):
    assert Outline(html, 0).main_text() == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=& a",
                "<p>",
                "</p>",
                "<li>",
                "<nav>",
                "<main>",
                "<!--",
                "<script>",
                "&#xD800;",
            ]
        )
    )
)
def test_parses_malformed_html(fragments):
    text = Outline("".join(fragments), -1).main_text()
    assert text == " ".join(text.split())
