import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerlens.llm import queries
from ledgerlens.llm.decision_tree import fit_tree
from ledgerlens.llm.html_blocks import FEATURES, extract_text_blocks
from ledgerlens.llm.html_examples import generate_example_pages
from ledgerlens.llm.html_extraction import extract_main_text, fit_block_classifier
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import read_table
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import make_text

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = make_text(60, 1)
SECOND = make_text(45, 2)
CHATTER = make_text(70, 3)
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}<p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"The headline\n{FIRST}\nYes.\nMore\n{SECOND}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'

# Synthetic layouts that do not appear in the decision tree's training data.
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU_HTML}</header>"
    f"<main><article>{ARTICLE_HTML}<aside>Buy this now</aside></article>"
    f'<section id="comments"><article><p>{CHATTER * 9}</p></article></section></main>'
    "<footer>Bye</footer>",
    f'<div id="topNav">{MENU_HTML}</div><div class="cookie-bar">We use cookies</div>'
    f'<div class="page with-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{CHATTER}</p></div></div>',
    f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Jo wrote</div><div>{CHATTER}</div></div>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;\n\t b&#33;<br>c<b>d</b></p>e", ["a & b! cd", "e"]),
        ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->x", ["x"]),
        (
            "<p>a <button>b</button> c<div hidden><p>d</div><select><option>e</select>",
            ["a c"],
        ),
        ("<p><b>a<br><p>&lt;b&gt;</i></p><![if x]>c<a href='", ["a", "<b>", "c"]),
        ("a<!-- never closed <p>b</p>", ["a"]),
        ("<script>'<!--'</script>a < b &c", ["a < b &c"]),
        (f"a&#{'9' * 5000};b&#0;&#xD800;", ["a\ufffdb\ufffd\ufffd"]),
    ],
)
def test_extracts_text_blocks(markup, blocks):
    assert extract_text_blocks(markup)[0] == blocks


def test_block_features_include_neighbour_word_counts_and_link_density():
    _, features = extract_text_blocks(
        "<li><a>one two</a><li>one <a>two</a> three four<li>one"
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![-&#; x", "<p>", "</p>", "<a>", "<nav>", "</>", "<svg/>"]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    blocks, features = extract_text_blocks("".join(fragments))
    assert len(blocks) == len(features) and np.isfinite(features).all()


def test_decision_tree_learns_threshold_rule():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = fit_tree(features[:1000], labels[:1000], max_depth=2, min_leaf=1)
    assert (tree.predict(features[1000:]) == labels[1000:]).mean() > 0.99


@pytest.mark.parametrize("layout", LAYOUTS, ids=["semantic", "named", "table", "bare"])
def test_classifier_generalizes_to_unseen_layouts(classifier, layout):
    blocks, features = extract_text_blocks(layout)
    assert "\n".join(np.array(blocks)[classifier.predict(features)]) == ARTICLE_TEXT


def test_classifier_accuracy_on_held_out_pages(spark, classifier):
    is_correct = []
    for page in generate_example_pages(spark, 150, seed=1).collect():
        blocks, features = extract_text_blocks(page.html)
        is_correct.extend(
            classifier.predict(features) == np.isin(blocks, page.main_text.split("\n"))
        )
    assert np.mean(is_correct) > 0.97


def test_handles_edge_cases_long_pages_and_empty_input(spark, classifier):
    nested_html = "<div>" * 20_000 + "<article>" + f"<p>{FIRST}" * 3000
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<nav>{MENU_HTML}</nav>"),
        (4, "u", nested_html),
    ]
    pages += [(5, "u", FIRST)] * 2
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).withColumn(
        "text", lit("extra")
    )
    texts = ["", "", "", "\n".join([FIRST] * 3000), FIRST, FIRST]
    expected = sort_rows(
        (page_id, url, text) for (page_id, url, _), text in zip(pages, texts)
    )
    assert collect_rows(extract_main_text(pages_df, classifier)) == expected
    assert (
        collect_rows(
            extract_main_text(create_local_df(spark, [], PAGES_SCHEMA), classifier)
        )
        == []
    )
    assert fit_block_classifier(generate_example_pages(spark, 0)).verdict


def test_extracts_articles_from_sample_pages(spark, medium_data):
    extracted = {
        row.page_id: row for row in queries.html_main_text(spark, medium_data).collect()
    }
    is_correct = []
    for page_id, page in collect_rows(
        read_table(spark, medium_data, "pages"), "page_id", "html"
    ):
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1])
        blocks = [
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        ]
        assert extracted[page_id].n_chars == len(extracted[page_id].text)
        is_correct.append(extracted[page_id].text == "\n".join(blocks))
    assert np.mean(is_correct) > 0.99
