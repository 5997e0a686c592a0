import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import PAGE_SCHEMA, table
from tests.support import collect_by_key
from tillwatch.llm.html_outline import Outline
from tillwatch.llm.site_templates import extract_main_text

# Synthetic HTML pages mapped to their expected main text.
SINGLE_PAGES = {
    "<title>T</title><style>p{}</style><script>'</p>'</script><!-- <p>x --><p>kept": "kept",
    "<p>a &amp;\n b&#233;&nbsp;&lt;p&gt;<p>in<b>li</b>ne<br>1 < 2": "a & bé <p>\ninline\n1 < 2",
    "<P title='a>b'>one<UL><li>two<li>three</ul><td>four<td>five": "one\ntwo\nthree\nfour\nfive",
    "<header>H</header><nav>N</nav><p>kept<aside>S</aside><form>F</form><footer>F": "kept",
    "<div class='top ad'>A</div><div id=cookie-bar>C</div><div class=shadow>kept</div>": "kept",
    "<body class=sidebar><div class='has-sidebar'><p>kept</div>": "kept",
    "<div><a href=/>Home</a> | <a href=/b>News</a></div><p>see <a>this</a>": "see this",
    "<p>intro<article><header><h1>Title</h1>By me</header><p>text</article>": "Title\ntext",
    "<article>text<section id=comments><article>reply</article></section>end": "text\nend",
    "<form><nav>N</nav><main>kept <span class=ad>A</span><i hidden>H</i></main></form>": "kept",
    "<p>kept<svg/> too<script>never closed <p>code": "kept too",
    "no markup": "no markup",
    "": "",
    "<div>" * 30_000 + "deep" + "<p>long" * 30_000: "deep" + "\nlong" * 30_000,
}


def page(article):
    """Wrap an article in boilerplate that cannot be identified from the markup alone."""
    return (
        f"<div><div>Welcome to us</div><div>{article}</div><p>All rights reserved</div>"
    )


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;x1", "<p", "</p>", "<li>", "<a>", "</b>", "<!--"])
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_produces_valid_outline(fragments):
    outline = Outline("".join(fragments))
    assert all(
        0 <= subtree.first < subtree.end <= len(outline.blocks)
        for subtree in outline.subtrees
    )


def test_oversized_character_reference_is_replaced():
    assert Outline(f"a&#{'9' * 5000};b &#{'0' * 5000}65;").blocks[0].text == "a�b A"


@pytest.mark.parametrize(
    ("other", "same"),
    [("<ul id=b>\n<li><a href=2>x</a>  y</ul>", True), ("<ul><li>x<li>y</ul>", False)],
)
def test_subtrees_hash_by_structure_and_text(other, same):
    digests = [
        Outline(markup).subtrees[-1].digest
        for markup in ("<ul><li>x y</li></ul>", other)
    ]
    assert (digests[0] == digests[1]) == same


def test_removes_repeated_boilerplate_per_host(spark):
    def make_article(page_id):
        return f"<p>Story {page_id}" + "<p>A popular quote" * (page_id % 3 == 0)

    rows = [
        (n, f"https://{'News' if n % 2 else 'news'}.example/{n}") for n in range(18)
    ]
    rows = [(*row, page(make_article(row[0]))) for row in rows]
    rows.append((20, "https://other.example/", page(make_article(20))))
    rows += [
        (n, f"https://mirror.example/{n}", page("<p>One article"))
        for n in range(30, 40)
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    actual = collect_by_key(
        extract_main_text(pages_df), "page_id", "text", "template_blocks"
    )

    assert actual[1] == ("Story 1", 2)
    assert actual[6] == ("Story 6\nA popular quote", 2)
    assert actual[20] == ("Welcome to us\nStory 20\nAll rights reserved", 0)
    assert "One article" in actual[30][0]


def test_standalone_and_edge_case_pages_use_markup_heuristics(spark):
    rows = [(page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGES)]
    rows += [(None, "no url", None)] + [(99, "http://a.example", "<p>🙂 again")] * 6
    pages_df = table(
        spark,
        rows,
        PAGE_SCHEMA,
        clashing=["host", "text", "template", "main", "n_chars"],
    )
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == len(rows) and all(
        row.n_chars == len(row.text) for row in actual
    )
    expected = dict(enumerate(SINGLE_PAGES.values())) | {None: "", 99: "🙂 again"}
    assert {row.page_id: row.text for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
