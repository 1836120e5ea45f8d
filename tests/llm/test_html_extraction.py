"""Test main-text extraction on hand-written synthetic pages and on the sample pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.llm.decision_tree import fit_tree, predict
from crowdlens.llm.example_pages import generate_example_pages
from crowdlens.llm.html_blocks import FEATURES, page_blocks
from crowdlens.llm.html_extraction import (
    fit_block_classifier,
    extract_labelled_blocks,
    extract_main_text,
)
from crowdlens.llm.queries import page_texts
from tests.llm.odd_corpus import LONG_TEXT, prose, with_conflicting_columns
from tests.support import column, make_df, read_table_rows

LINES = ["A headline", prose(1, 60), "Yes.", prose(2, 90), prose(3, 25)]
HEADLINE = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES[1:])
BODY = HEADLINE + PARAGRAPHS
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BOILERPLATE_TEXT = prose(4, 30)
COMMENTS_HTML = f"<p>{prose(5, 400)}</p><p>{BOILERPLATE_TEXT}</p>"
TAGS = [
    f"<{end}{tag}>"
    for tag in "article button div h1 h2 main p".split()
    for end in ("", "/")
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{MENU_HTML}</ul></nav>
        <main><article>{BODY}<footer>Filed under things</footer></article>
        <section id="comments"><article><p>{prose(5, 400)}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><form><label>{BOILERPLATE_TEXT}</label><button>Go</button></form>""",
    "named divisions": f"""<div class="page has-sidebar"><div id="topMenu"><ul>{MENU_HTML}</ul></div>
        <div class="cookie_banner">{BOILERPLATE_TEXT}</div><div id="content">{BODY}
        <div class="ad">{BOILERPLATE_TEXT}</div></div><div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "bare divisions": f"""<div class="c1"><ul>{MENU_HTML}</ul></div><div class="c2">{BODY}</div>
        <div class="c3"><h3>More</h3><ul>{MENU_HTML}</ul></div><div class="c4">© A site, 2025</div>""",
    "a table": f"""<table><tr><td><ul>{MENU_HTML}</ul>Our partners say hello<td>{BODY}
        <tr><td>© A site. <a href="/">Imprint</a></table>""",
    "one form": f"<form><nav>{MENU_HTML}</nav><div>{BODY}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "an article header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}</article>",
    "divisions as paragraphs": f"<nav>{MENU_HTML}</nav><div>{BODY.replace('p>', 'div>')}</div>",
    "modifier classes": f"<article>{BODY.replace('</h1>', '</h1><div class=has-ads>')}</article>",
    "nothing else": BODY,
    "comments as articles": f"<article>{BODY}<article>{COMMENTS_HTML}</article></article>",
    "comments under a heading": f"<div>{BODY}<div><h3>2 Comments</h3>{COMMENTS_HTML}</div></div>",
    "unmarked long comments": f"<ul>{MENU_HTML}</ul><div>{BODY}</div><div>{COMMENTS_HTML}</div>",
    "comments in the main part": f"<main><div>{BODY}</div><div>{COMMENTS_HTML}</div></main>",
    "a standfirst": f"<div><div>{BODY.replace('</p>', '</p></div><div>', 1)}</div></div><p>© Site",
    "a share bar": f"<div><div>{HEADLINE}</div><ul class=share>{MENU_HTML}</ul>{PARAGRAPHS}</div>",
    "only a subheading": f"<div><p>{LINES[0]}{PARAGRAPHS.replace('<p>Yes.</p>', '<h2>Yes.</h2>')}",
    "sections": "<main><section>"
    + BODY.replace("<p>Yes.</p>", "</section><section><h2>Yes.</h2>"),
    "teasers": f"""<article>{BODY}</article>
        <article><h3><a href="/">Read on</a></h3><p>{BOILERPLATE_TEXT}</p></article>""",
    "a headline above the body": f"<main>{HEADLINE}<div class=entry>{PARAGRAPHS}</div></main>",
    "a header in the main part": f"<main><header>{HEADLINE}</header>{PARAGRAPHS}</main>",
    "a linked headline": f'<article><h1><a href="/">{LINES[0]}</a></h1>{PARAGRAPHS}</article>',
    "a linked paragraph": f"<article>{BODY.replace('Yes.', '<a href=/>Yes.</a>')}</article>",
    "the site's name on top": f"""<div><h1><a href="/">Site</a></h1></div><ul>{MENU_HTML}</ul>
        <div>{BODY.replace("h1>", "h2>")}</div><div>© A site, 2025</div>""",
    "sections named by subject": f"""<article>{HEADLINE}<section id="social-impact"><p>{LINES[1]}
        </section><section id="side-effects"><h2>{LINES[2]}</h2><p>{LINES[3]}</section>
        <section id="related-work"><p>{LINES[4]}</section></article>""",
    "open comments": f'<article class="post comments-open">{BODY.replace("h1>", "h2>")}</article>',
    "inline furniture": f"""<article>{HEADLINE}<span class="ad">{BOILERPLATE_TEXT}</span>
        {PARAGRAPHS.replace("Yes.", 'Y<ins class="advert">Buy <ins>it</ins> now</ins>es.')}
        <cookie-banner><p>{BOILERPLATE_TEXT}</p></cookie-banner></article>""",
    "hidden words": f"<article>{BODY.replace('Yes.', 'Yes<span hidden>, or no</span>.')}</article>",
    "comments after a heading": f"<article>{BODY}<h3>Comments</h3>{COMMENTS_HTML}</article>",
    "an unmarked box of links": f"<article>{BODY}<h3>Read more</h3><ul>{MENU_HTML}</ul></article>",
}


@pytest.fixture(scope="module")
def classifier():
    return fit_block_classifier()


def extract_main_texts(spark, classifier, pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        make_df(spark, "html string", [(page,) for page in pages])
    )
    return column(pages_df.coalesce(1), extract_main_text(classifier))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, classifier, layout):
    assert (
        extract_main_texts(spark, classifier, [LAYOUTS[layout]])[0].split("\n") == LINES
    )


def test_handles_edge_case_pages(spark, classifier):
    expected = {
        None: "",
        "": "",
        "<footer>Nothing but a footer</footer>": "",
        "just text": "just text",
        "<article><p> a\n\t&amp;lt; &#x41;<b>b</b>&eacute;<br>c </p></article>": "a &lt; Abé c",
        '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p>seen<p hidden>not': "seen",
        "<article><p><b>one<br><p>two</i></div><br><br>three": "one\ntwo\nthree",
        f"<p>a<![odd[ x ]]>b&#{'9' * 5_000};": "ab�",
        "<div>" * 20_000 + "deep": "deep",
        f"<article><p>{LONG_TEXT}": LONG_TEXT,
    }
    assert extract_main_texts(spark, classifier, [*expected, ""]) == [
        *expected.values(),
        "",
    ]


def test_block_features_include_neighbour_word_counts_and_link_density():
    blocks, features = page_blocks(
        '<p>one <a href="/">two</a></p><p>three</p><p>a b c</p>'
    )
    assert blocks == ["one two", "three", "a b c"]
    assert features[1, :6].tolist() == [1, 0, 2, 0.5, 3, 0]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(["word ", "Comments", *TAGS])))
def test_main_content_blocks_are_contiguous_for_any_nesting(fragments):
    _, features = page_blocks("".join(fragments))
    content_indices = np.flatnonzero(features[:, FEATURES.index("story_place")] == 1)
    assert (np.diff(content_indices) == 1).all()


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from('< </ > <! <![ <!-- &# p div a li td script = " x ; /'.split())
    )
)
def test_parser_handles_malformed_html(fragments):
    blocks, features = page_blocks("".join(fragments))
    assert (
        features.shape == (len(blocks), len(FEATURES)) and np.isfinite(features).all()
    )


def test_classifier_accuracy_on_held_out_pages(classifier):
    features, labels = extract_labelled_blocks(
        generate_example_pages(1_200)[len(generate_example_pages()) :]
    )
    assert np.mean(predict(classifier, features) == labels) >= 0.98


@pytest.mark.parametrize("prefix", ["words", "link_density", ("previous_", "next_")])
def test_permuting_feature_group_increases_errors(classifier, prefix):
    features, labels = extract_labelled_blocks(
        generate_example_pages(1_200)[len(generate_example_pages()) :]
    )
    baseline_errors = np.sum(predict(classifier, features) != labels)
    feature_mask = [name.startswith(prefix) for name in FEATURES]
    features[:, feature_mask] = np.random.default_rng(0).permutation(
        features[:, feature_mask]
    )
    assert np.sum(predict(classifier, features) != labels) > 1.25 * baseline_errors


def test_tree_learns_feature_interaction():
    features = np.random.default_rng(1).integers(0, 4, (200, 3)).astype(float)
    labels = (features[:, 0] > 0) != (features[:, 2] > 2)
    assert np.array_equal(predict(fit_tree(features, labels, 4, 0), features), labels)


def test_custom_training_labels_determine_extracted_blocks(spark):
    page = "<h1>Kept</h1><p>Left out</p>"
    schema = "html string, text string"
    headline_classifier = fit_block_classifier(
        make_df(spark, schema, [(page, "Kept")] * 3 + [(None, None)])
    )
    assert extract_main_texts(spark, headline_classifier, [page]) == ["Kept"]
    assert extract_main_texts(
        spark, fit_block_classifier(make_df(spark, schema, [])), [page]
    ) == [""]


def test_extracts_exact_article_text_from_sample_pages(spark, large_sample_dir):
    rows_by_id = {
        row.page_id: row for row in page_texts(spark, large_sample_dir).collect()
    }
    for page in read_table_rows(large_sample_dir, "pages"):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert rows_by_id[page["page_id"]][1:] == (page["url"], expected, len(expected))
