"""Test that extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from marquee.llm.html_text import composite_density, extract_main_text, main_text
from marquee.llm.queries import page_texts
from tests.llm.support import (
    index_by_id,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
)
from tests.support import values

ONE, TWO, THREE, OTHER = (" ".join(generate_words(seed, 60)) for seed in range(4))
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12)) + "</ul>"
)
PARAGRAPHS = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}\n\n{THREE}"

LAYOUTS = {
    "nameless containers": f"""<div>{LINKS}</div><div><div><h1>Title</h1>{PARAGRAPHS}</div>
        <div><h3>More</h3>{LINKS}</div></div><div>Imprint <a href=/>Home</a></div>""",
    "long comments": f"""<header>{OTHER}</header><main><article><header><h1>Title</h1></header>
        {PARAGRAPHS}</article><section id="readerComments">{f"<p>{OTHER}</p>" * 9}</main>""",
    "sections": f"""<nav>{LINKS}</nav><article class="post has-sidebar"><h1>Title</h1><section>
        <p>{ONE}</section><section><p>Short.</section><section><p>{TWO}<p>{THREE}</article>""",
    "furniture inside": f"""<div class=content><h1>Title</h1><p>{ONE}</p>
        <div class="ad-slot">{OTHER}</div><p>Short.</p><form><p>Sign up<input></form>
        <p hidden>{OTHER}<p>{TWO}<aside>{OTHER}</aside><script>a = "<p>{OTHER}</p>"</script>
        <style>p {{}}</style><!-- <p>no --><p>{THREE}</div>""",
    "split by an advert": f"""<div>{LINKS}</div><div><div><h1>Title</h1><p>{ONE}<p>Short.</div>
        <div class=promo>Buy</div><div><p>{TWO}<p>{THREE}</div></div>""",
    "table in a form": f"<form><table><tr><td>{LINKS}<td><h1>Title</h1>{PARAGRAPHS}</table></form>",
    "headline outside": f"<div>{LINKS}</div><div><h1>Title</h1><div>{PARAGRAPHS}</div></div>",
    "named wrapper": f"""<div class="layout sidebar-left"><div class=sidebar>{OTHER}</div>
        <div><h1>Title</h1>{PARAGRAPHS}</div></div>""",
    "bare body": f"<title>{OTHER}</title>{LINKS}<h1>Title</h1>{PARAGRAPHS}<footer>{OTHER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("menu", ["", LINKS], ids=["no links", "menu"])
@pytest.mark.parametrize("n_paragraphs", [8, 40])
def test_keeps_dense_sibling_paragraphs_without_article_element(menu, n_paragraphs):
    page = f"""{menu}<div><h1>Title</h1><p>{ONE}</p><div>{f"<p>{TWO}</p>" * n_paragraphs}</div>
        <p>{THREE}</p><p class=promo>{OTHER}</p><p>Back to top</p></div><p>Imprint</p>"""
    assert main_text(page).split("\n\n") == ["Title", ONE, *[TWO] * n_paragraphs, THREE]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a&amp;b &lt;i&gt;\n caf&eacute;&#33;<br>un<b>bro</b>ken",
            "a&b <i> café! unbroken",
        ),
        (
            "<p>Some words <a href=/>and a link</a> in it.",
            "Some words and a link in it.",
        ),
        ("<p><b>one<p>two</b></div></p><p>three<a hre", "one\n\ntwo\n\nthree"),
        ("<p>kept<!-- never <b>closed", "kept"),
        ("<![odd]><p>1 < 2 &am", "1 < 2 &am"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav><script>open(", ""),
        pytest.param("<div><b>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>wide" * 20_000, "\n\n".join(["wide"] * 20_000), id="wide"),
    ],
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert main_text(page) == text


def test_links_and_tags_reduce_density():
    baseline = composite_density(500, 0, 5, 0, 0.2)
    assert baseline > composite_density(500, 0, 50, 0, 0.2)
    assert (
        baseline
        > composite_density(500, 250, 5, 2, 0.2)
        > composite_density(500, 500, 5, 5, 0.2)
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    rows_by_id = index_by_id(page_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        row = rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = make_edge_case_documents(spark, "<p>é😀</p>").selectExpr(
        "*", "text AS html"
    )
    result_df = extract_main_text(pages_df)
    assert values(result_df, "text", "n_chars") == [("", 0)] * 2 + [("é😀", 2)] * 4
    assert preserves_conflicting_columns(result_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
