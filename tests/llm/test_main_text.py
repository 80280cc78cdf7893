"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import generate_words, table
from tests.tables import assert_rows_equal
from topicloom.llm.main_text import extract_main_text, html_to_main_text

ONE, TWO, THREE, NOISE = (" ".join(generate_words(seed, 60)) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_words("menu", 12)
)
PARAGRAPHS = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{PARAGRAPHS}"
FRAGMENTS = [
    "<a href=x>",
    *"</a> <p> </p> <div> </div> <![x <!-- <svg> <td> <h1> &#0; &#x110000; < > word".split(),
]
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"<header>{NOISE}</header><nav><ul>{LINKS}</ul></nav><article>{ARTICLE_HTML}</article><footer>{NOISE}",
    "unlabelled": (
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div><div>© Us"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> © Us</table>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div id=readerComments>{f'<article><p>{NOISE}</article>' * 9}</div>",
    "title beside the body": f"<ul>{LINKS}</ul><div><h1>Title</h1><div>{PARAGRAPHS}</div></div>",
    "header in the article": f"<article><header><h1>Title</h1><span>By me</span></header><div>{PARAGRAPHS}</div>",
    "split": f"<ul>{LINKS}</ul><div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</div><ul>{LINKS}</ul><div><p>{THREE}</div>",
    "interrupted": f"<article>{ARTICLE_HTML}<div class='ad-slot'>{NOISE}</div><form><p>{NOISE}</form><ul>{LINKS}</ul>",
    "wrapped in a form": f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><aside>{NOISE}</aside></div></form>",
    "unread": f"<title>{NOISE}</title><script>'</p><p>{NOISE}'</script><!-- {NOISE} -->{ARTICLE_HTML}<p hidden>{NOISE}",
    "no script": f"<div><noscript><div><p>{NOISE}</p></div>{NOISE}</noscript>{ARTICLE_HTML}</div>",
    "prose outside main": f"<ul>{LINKS}</ul><div>{NOISE}</div><main><div>{ARTICLE_HTML}</div></main>",
    "misleading class": f"<article class=comments-open>{ARTICLE_HTML}</article><div id=comments>{f'<p>{NOISE}' * 9}</div>",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        html_to_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"Title\n{ONE}\nShort.\n{TWO}\n{THREE}"
    )


def test_decodes_entities_and_normalizes_whitespace():
    html = "<article><p> Fish\n&amp;  <b>chi</b>ps&#33;<br>See <a href=x>this</a>"
    html += "<p><b>Open<ul><li>a<li>b</ul>tail<hr>end"
    assert html_to_main_text(html) == "Fish & chips! See this\nOpen\na\nb\ntail\nend"


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in html_to_main_text(" ".join(fragments))


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("just text", "just text"),
        (f"<ul>{LINKS}</ul>", ""),
        (f"a &#{'9' * 5000}; b", "a \N{REPLACEMENT CHARACTER} b"),
        (f"<p>{ONE}" * 3000, "\n".join([ONE] * 3000)),
    ]
    pages_df = table(
        spark, "pages", [(None, None, html) for html, _ in cases], clashing=["text"]
    )
    assert_rows_equal(
        extract_main_text(pages_df), [(None, None, text) for _, text in cases]
    )
    assert_rows_equal(extract_main_text(table(spark, "pages", [])), [])
