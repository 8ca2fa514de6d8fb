"""The pages and user comments in this file are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pytest

from fillflow.llm import dom, queries
from fillflow.llm.html_extraction import (
    fit_content_model,
    generate_layout_pages,
    extract_main_texts,
    with_main_text,
)
from fillflow.llm.page_layouts import layout_page
from fillflow.llm.tree_crf import Forest, TreeModel
from tests.llm.corpus import generate_text, read_table_rows

A, B, C, OTHER = (generate_text(seed, 45) for seed in range(4))
NAV_LINKS_HTML = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(6))
HANDWRITTEN_PAGES = {
    "blog with long comments": (
        f"""<header><h1>A site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div id="cookieBanner"><p>{OTHER}</p><button>Fine</button></div>
        <main><article class="post tag-social"><header><h1>The title</h1></header><p>{A}</p>
        <div class="ad-slot"><p>{OTHER}</p></div><h2>More</h2><ul><li>one<li>two</ul><p>{B}</p>
        <footer>Filed under {NAV_LINKS_HTML}</footer></article>
        <section id="comments">{f"<article><p>{OTHER}</p></article>" * 60}</section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
        ["The title", A, "More", "one", "two", B],
    ),
    "unnamed boxes": (
        f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>The title</h1><p>{A}</p><p>Yes.</p><p>{B}</p><p>{C}</p>
        </div><div><h3>See also</h3>{NAV_LINKS_HTML}</div></div><div>Printed on recycled electrons</div>""",
        ["The title", A, "Yes.", B, C],
    ),
    "layout table": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h2>News</h2><p>{A}<p>{B}<tr><td>Imprint {NAV_LINKS_HTML}</table>",
        ["News", A, B],
    ),
    "page within a form": (
        f"""<form><div class="page has-sidebar"><div class="menu">{NAV_LINKS_HTML}</div><div id="content">
        <h1>The title</h1><div>{A}</div><div>{B}</div></div><div class="sidebar"><p>{OTHER}""",
        ["The title", A, B],
    ),
    "tiny article": (
        f'<div class="ad">{OTHER * 9}</div><article><h1>Hm</h1><p>No.</p></article><footer>{OTHER}',
        ["Hm", "No."],
    ),
    "misleading wrapper": (
        f"""<div class="content-sidebar-wrap"><main><article><h1>The title</h1><p>Brief.</p>
        </article></main><aside><p>{OTHER}</p></aside></div><div class="z9">{OTHER}</div>""",
        ["The title", "Brief."],
    ),
    "clutter within the article": (
        f"""<div class="post"><h1>The title</h1><p>{A}</p><aside>{OTHER}</aside><p>{B}</p>
        <form><label>Mail</label><input></form><p class="notice">{OTHER}</p><nav>{NAV_LINKS_HTML}</nav>
        <div class="comment"><p>{OTHER}</p></div><div class="comment"><p>{C}</p></div></div>""",
        ["The title", A, B],
    ),
    "unnamed comments beside the article": (
        f"<article><h1>Hm</h1><p>{A}</p></article><div>{f'<div><b>Al</b><p>{B}</p></div>' * 9}",
        ["Hm", A],
    ),
    "article in two boxes": (
        f"""<div class="k1">{NAV_LINKS_HTML}</div><div class="k2"><h1>The title</h1><p>{A}</p></div>
        <div class="k3">Buy {NAV_LINKS_HTML}</div><div class="k2"><p>{B}</p><p>{C}</p></div>""",
        ["The title", A, B, C],
    ),
    "a box around each paragraph": (
        f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>The title</h1></div><div><p>{A}</p></div>
        <div><p>{B * 4}</p></div><div><p>Yes.</p></div></div><div>{OTHER}</div>""",
        ["The title", A, B * 4, "Yes."],
    ),
    "comments known only by their heading": (
        f"""<div><h1>The title</h1><p>{A}</p>
        <div><h3>Comments (9)</h3>{f"<div><p>{OTHER}</p></div>" * 9}</div></div>""",
        ["The title", A],
    ),
    "linked logo and a lesser headline": (
        f"""<div><h1><a href="/">A site</a></h1>{NAV_LINKS_HTML}</div><div><h2>News</h2><p>{A}</p></div>
        <div>{f"<div><i>Al</i><p>{OTHER}</p></div>" * 6}</div>""",
        ["News", A],
    ),
    "unnamed notice, sidebar and footer with prose": (
        f"""<div class="q1"><p>{OTHER}</p><button>Fine</button></div><div class="q2">{NAV_LINKS_HTML}</div>
        <div class="q3"><div class="q4"><h3>About</h3><p>{OTHER}</p></div><div class="q5">
        <h1>The title</h1><p>{A}</p><h2>More</h2><p>{B}</p></div></div><div><p>{OTHER}</p></div>""",
        ["The title", A, "More", B],
    ),
    "headline above the body": (
        f"""<div class="r1">{NAV_LINKS_HTML}</div><div class="r2"><h1>The title</h1>
        <div class="r3"><p>{A}</p><p>{B}</p></div>
        <div class="r4">{f'<div class="r5"><b>Al</b><p>{OTHER}</p></div>' * 4}</div></div>""",
        ["The title", A, B],
    ),
    "sections and teasers": (
        f"""<main><h1>The title</h1><section><h2>One</h2><p>{A}</p></section>
        <section><h2>Two</h2><p>{B}</p></section></main>
        <div>{f'<article><h3><a href="/">Next</a></h3><p>{OTHER}</p></article>' * 3}</div>""",
        ["The title", "One", A, "Two", B],
    ),
    "nested lists": (
        f"<article><p>{A}</p><ul>{'<li>outer<ul><li>inner</ul>' * 2}</ul></article>",
        [A, *["outer", "inner"] * 2],
    ),
    "only a headline": (
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Hm</h1></article><footer>{A}",
        ["Hm"],
    ),
    "bare paragraphs": (
        f"<nav>{NAV_LINKS_HTML}</nav><p>{A}</p><p>{B}</p><footer>{OTHER}</footer>",
        [A, B],
    ),
    "one short paragraph": ("<p>Hello world</p>", ["Hello world"]),
    "plain text": (A, [A]),
    "no content": (f"<nav>{NAV_LINKS_HTML}</nav><footer><p>{OTHER}</p></footer>", []),
    "only named clutter": (
        f'<div class="ad">{OTHER}</div><div class="footer"><p>{A}</div>',
        [],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_layout_pages(spark))


def declared_text(page):
    blocks = re.split("</?(?:h1|p)>", page.split("<article>")[1].split("</article>")[0])
    words = (html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks)
    return "\n\n".join(map(" ".join, filter(None, words)))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;amp; b&#233;&#x1F600;&nbsp; <i>c</i>d<br>e", ["a &amp; bé😀 cd e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<p>b<p><b>c</div>d</p>e<hr>f", ["a", "b", "c", "d", "e", "f"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><select><option>d</select>',
            ["b"],
        ),
        ("<b><p>a</b>b</p><noscript><p>c</noscript>1 < 2", ["ab", "1 < 2"]),
        ("<![oops[ x ]]>a&#" + "9" * 5000 + ";", ["a\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert [node.text for node in dom.parse(page) if node.text] == blocks


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    tree_model = TreeModel(rng.normal(size=(3, 7)), rng.normal(size=(3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(depths)
    marginals = np.zeros((3, 7))
    edge_counts = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        state_pairs = states[parents[children]], states[children]
        weight = np.exp(
            tree_model.feature_weights[states, nodes].sum()
            + tree_model.edge_weights[state_pairs].sum()
        )
        marginals[states, nodes] += weight
        np.add.at(edge_counts, state_pairs, weight)
    normalizer = marginals[:, 0].sum()
    inferred = tree_model.infer(Forest(parents, depths, nodes[:, None]))
    for actual, expected in zip(
        inferred, (marginals / normalizer, edge_counts / normalizer, np.log(normalizer))
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("name", HANDWRITTEN_PAGES)
def test_extracts_main_text_from_handwritten_pages(model, name):
    page, blocks = HANDWRITTEN_PAGES[name]
    assert extract_main_texts(model, [page]) == ["\n\n".join(blocks)]


def test_generalizes_to_unseen_layouts_and_site(model, medium_tables):
    pages, texts = zip(*map(layout_page, range(10_000, 10_300)))
    assert np.mean(np.array(extract_main_texts(model, pages)) == texts) >= 0.95
    pages = [page for (page,) in read_table_rows(medium_tables, "pages", "html")]
    assert extract_main_texts(model, pages) == list(map(declared_text, pages))


def test_handles_edge_case_rows_and_very_large_pages(spark, model):
    long_page = f"<article>{f'<p>{A}' * 5000}</article>"
    nested_page = "<div>" * 5000 + A
    rows = [
        (1, None, "old"),
        (None, "", None),
        (3, long_page, ""),
        (4, nested_page, ""),
        (4, nested_page, ""),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    texts = [row.text for row in with_main_text(pages_df, model).collect()]
    assert texts == ["", "", "\n\n".join([A] * 5000), A, A]
    assert with_main_text(pages_df.limit(0), model).count() == 0


def test_query_extracts_every_article(spark, medium_tables):
    rows = read_table_rows(medium_tables, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, declared_text(page), len(declared_text(page)))
        for page_id, url, page in rows
    ]
    assert (
        sorted(queries.main_text_extraction(spark, medium_tables).collect()) == expected
    )
