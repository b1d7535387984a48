"""Test that articles embedded in synthetic site layouts are extracted unchanged."""

import html
import random
import re
from collections import Counter

import pytest

from axlehouse.llm.dom import Page
from axlehouse.llm.html_extraction import extract_main_text
from axlehouse.llm.queries import page_texts
from axlehouse.llm.wrappers import extract_articles, match_children
from tests.llm.support import to_multiset, pages, generate_text

COOKIE_NOTICE = f"We use cookies. {generate_text(0, 300)}"

# Only the first two layouts identify their sections with semantic tags or descriptive names.
LAYOUTS = {
    "semantic": """
        <header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>{blurb}</p></header>{body}<div class="share">{advert}</div>
        <form><label>Mail</label><input></form><footer>{blurb}</footer>
        <section id="comments">{comments}</section></article><aside>{teasers}</aside></main>
    """,
    "named": """
        <div class="page has-sidebar"><div id="masthead">{blurb}</div><div class=cookieBar>{notice}
        </div><div class="post"><h2>{title}</h2><div class="entry">{body}
        <span class="ad-slot">{advert}</span></div></div><div class="comments">{comments}</div>
        <div class="sidebar">{teasers}</div></div>
    """,
    "obscure": """
        <div class="a">{menu}</div>{optional}<div class="b"><div class="c"><h1>{title}</h1>{first}
        <div class="d">{advert}</div>{rest}<p>Thank you for reading.</p>
        <div class="e"><h3>Your views</h3>{comments}</div></div><div class="f">{teasers}</div></div>
        <div class="g"><p>{notice}</p></div>
    """,
    "nameless": """
        <div>{menu}</div>{optional}<div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{advert}</p></div></div><div><p>{notice}</p><p>{blurb}</p></div>
    """,
    "table": """
        <form><table><tr><td colspan=2>The Site<tr><td>{menu}<td><h1>{title}</h1>{lines}
        <td>{advert}<tr><td>{notice}</table></form>
    """,
    "sections": """
        <div>{menu}</div><div class="k"><h1>{title}</h1>{sections}</div><div>{advert}</div>
    """,
    "boxes": """
        <div>{menu}</div><div class="k"><h1>{title}</h1>{boxes}</div><div class="l">{comments}</div>
    """,
    "misnamed": """
        <div>{menu}</div><div class="content sidebar-left"><h1>{title}</h1>{body}</div>
        <div class="sidebar">{teasers}</div>
    """,
    "split": """
        <nav>{menu}</nav><div class="m"><h1>{title}</h1><div class="n">{first}</div>
        <div class="o">{advert}</div><div class="p">{rest}</div></div><div>{comments}</div>
    """,
    "flat": """
        <div>{menu}</div><h1>{title}</h1>{body}<div class="q">{advert}</div>
        <div class="r">{comments}</div><p>Thank you for reading.</p>
    """,
}


def make_site_page(
    layout: str, seed: int, story_id: int | None = None
) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng, story_id = random.Random(seed), seed if story_id is None else story_id
    title = " ".join(generate_text(story_id, 6).split())
    sizes = random.Random(story_id).choices(range(20, 90), k=2 + story_id % 5)
    blocks = [
        generate_text(100 * story_id + n + 1000, size) for n, size in enumerate(sizes)
    ]

    def make_boilerplate(
        template: str, min_count: int, max_count: int, num_words: int
    ) -> str:
        texts = (
            generate_text(rng.getrandbits(30), num_words)
            for _ in range(rng.randint(min_count, max_count))
        )
        return "".join(template.format(text) for text in texts)

    body = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks),
        first=f"<p>{blocks[0]}",
        rest="".join(f"<p>{block}" for block in blocks[1:]),
        lines="<br><br>".join(blocks),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks),
        boxes="".join(f"<div>{block}</div>" for block in blocks),
        menu="<ul>" + make_boilerplate('<li><a href="/">{}</a>', 3, 9, 2) + "</ul>",
        comments=make_boilerplate("<div><div>reader</div><p>{}</p></div>", 0, 12, 40),
        teasers=make_boilerplate('<div><a href="/">more</a><p>{}</p></div>', 2, 4, 25),
        optional=make_boilerplate("<div>{}</div>", 0, 1, 12),
        advert=make_boilerplate("{}", 1, 1, 15),
        blurb=make_boilerplate("{}", 1, 1, 8),
        notice=COOKIE_NOTICE,
    )
    page = f"<!DOCTYPE html><html><head><title>{title} | The Site</title></head><body>{body}"
    return page, " ".join(" ".join([title, *blocks]).split())


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "stories", [range(30), range(5), [0] * 20 + [1, 2, 3], [4] * 6]
)
def test_wrapper_extracts_original_articles(layout, stories):
    markup, expected = zip(
        *(make_site_page(layout, n, story) for n, story in enumerate(stories))
    )
    actual = extract_articles([Page(page_html) for page_html in markup])
    if len(set(stories)) == 1:
        # With only one distinct article, a boilerplate closing line is indistinguishable from it.
        actual = [text.removesuffix(" Thank you for reading.") for text in actual]
    assert actual == list(expected)


def test_learns_one_wrapper_per_site_layout():
    markup, expected = zip(
        *(make_site_page(layout, n) for n, layout in enumerate([*LAYOUTS] * 5))
    )
    assert extract_articles([Page(page_html) for page_html in markup]) == list(expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a&amp;b &lt;i&gt; &#233;&#xE9;&eacute &amp;amp;&nbsp; c",
            "a&b <i> ééé &amp; c",
        ),
        ("<p>un<b>bro</b>ken<br>line</p><p>\n next\t</p>", "unbroken line next"),
        (
            "<p>1 < 2 <i title='a > b'>x</i><!-- <p>no --><script>'</p>no'</script>y",
            "1 < 2 xy",
        ),
        (
            "<p>see <a href=x>the link</a><p hidden>no<p style='display: none'>no",
            "see the link",
        ),
        ("<p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table><p>f", "a b c d e f"),
        ("<nav>menu</nav><footer>the end</footer>", ""),
        ("plain text <b", "plain text"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>x" + "<a <a" * 50_000, "x"),
        ("<p>&#" + "9" * 5000, "\ufffd"),
        ("<div>w</div>" * 20_000, " ".join(["w"] * 20_000)),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_articles([Page(markup)]) == [text]


def test_matches_children_in_order_by_subtree_structure():
    left = Page("<div><ul></ul></div><div><h1></h1><p></p></div><nav></nav>").root
    right = Page(
        "<nav></nav><div></div><div><p></p></div><div><ul></ul></div><nav></nav>"
    ).root
    assert match_children(left, right) == (12, [(0, 1), (1, 2), (2, 4)])


def test_extraction_handles_skewed_hosts_and_edge_cases(spark, without_broadcasts):
    cases = [
        (n, f"https://big.example/{n}", *make_site_page("obscure", n))
        for n in range(150)
    ]
    cases += [
        (n, f"//u@Small.example:8{n}?q", *make_site_page("table", n)) for n in range(4)
    ]
    cases += [(1, "https://one.example/", *make_site_page("semantic", 1))] * 120
    long_text = " ".join(generate_text(1, 200_000).split())
    cases += [
        (None, None, None, ""),
        (7, "", "", ""),
        (8, "//long.example", f"<p>{long_text}", long_text),
    ]
    result = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert to_multiset(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, markup in spark.read.parquet(f"{sample}/pages.parquet").collect():
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, sample)) == Counter(expected)
