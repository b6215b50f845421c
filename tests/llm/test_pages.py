"""Main text of web pages: small cases, and accuracy on made-up layouts that training has not seen."""

import re

import pytest

from tidemark.llm.html_text import Page, extract_text, fit_extractor, main_texts
from tidemark.llm.page_layouts import pages


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(spark)


def test_layouts_not_trained_on(trees):
    made = pages(300, seed=99)
    want = ["\n".join(text for node, text in page.blocks() if page.marked[node]) for page in map(Page, made)]
    unnamed = [re.sub(r' data-main| (?:class|id)="[^"]*"', "", html) for html in made]
    assert sum(a == b for a, b in zip(main_texts(made, trees), want, strict=True)) >= 0.93 * len(made)
    assert sum(a == b for a, b in zip(main_texts(unnamed, trees), want, strict=True)) >= 0.9 * len(made)


def test_text_of_blocks(trees):
    html = "<body><article><h1>A &amp; B</h1><p>one\n  two<br>three<p>caf&eacute; <b>now</b></p><script>var t='</p>'</script></article></body>"
    assert main_texts(["", "plain", html], trees) == ["", "plain", "A & B\none two three\ncafé now"]


def test_odd_pages(spark):
    rows = [(1, None, "u", "old"), (2, "", None, "old"), (2, "<p>x", "u", None), (3, "<p>" + "word " * 50_000, "u", "old")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string"))
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, len(r.text)) for r in found.collect()) == [(1, 0), (2, 0), (2, 1), (3, 249_999)]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


@pytest.mark.parametrize(
    "before",
    [
        '<div><input list="t"><datalist id="t"><option value="a"><option value="b"></datalist></div>',
        "<div><select><option>a<option>b</select></div>",
        "<form><button>Search</form>",
        "<div><object data='x'><div>no</div></div>",
        "<nav><svg><title>menu</title></svg></nav>",
    ],
)
def test_omitted_end_tags_hide_no_article(trees, before):
    sentences = "The river rose in the night, and by noon the bridge was closed. " * 8
    html = f"<body>{before}<article><h1>Flood</h1><p>{sentences}</p><p>About <math><mi>x</mi><mo>=</mo><mn>3</mn></math> metres.</p></article></body>"
    assert main_texts([html], trees) == [f"Flood\n{sentences.strip()}\nAbout x=3 metres."]
