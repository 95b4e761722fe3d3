"""All pages in these tests are synthetic, and many are intentionally malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm import queries
from ledgerwind.llm.html_text import extract_text, render_text
from ledgerwind.llm.html_tree import parse_page
from tests.llm.corpus import collect_records, make_texts_df, with_conflicting_columns


def html_to_text(source):
    return render_text(parse_page(source).body)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<h1>Title</h1>lead<p>one<p>two <b>bo</b>ld<div>a</div><div>b",
            "Title\n\nlead\n\none\n\ntwo bold\n\na\nb",
        ),
        ("  a \n\t b <i> c </i> d<br> e<br><br>f<br>", "a b c d\ne\n\nf"),
        (
            "a&amp;b &lt;p&gt; &#x1F600;&nbsp;&eacute 1 < 2 &bogus;",
            "a&b <p> 😀\xa0é 1 < 2 &bogus;",
        ),
        ("x<pre>\n  a  b\r\n\n   <b>c</b></pre>y", "x\n\n  a  b\n\n   c\n\ny"),
        ("a</p>b</br>c</div>d", "a\n\nb\ncd"),
        ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
        ('<A title="1 > 0" href=x>link</a><img alt=no>!<b class="cut', "link!"),
        (
            "a<div style='display:inline'>b</div><span style='DISPLAY: block'>c</span>",
            "ab\nc",
        ),
        (
            "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
            "  a\n\n  b\n\nc\n  d\ne",
        ),
        ("<select><option>a<option>b</select><textarea><b>c</textarea>", "a\nb\n<b>c"),
    ],
)
def test_renders_blocks_and_whitespace(source, expected):
    assert html_to_text(source) == expected


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<!doctype html><head><title>no</title><style>p{}</style><script>'</p><p>no'</SCRIPT >yes",
            "yes",
        ),
        ("a<!-- no <p> -->b<!-->c<?no?><template><p>no</template>d<!-- no", "abcd"),
        (
            "<p hidden>no<p>yes<p style='color:red; display : none'>no<div>also</div>",
            "yes\n\nalso",
        ),
        ("<ul><li hidden>no<b>no<li>yes</ul>", "- yes"),
        (
            "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>",
            "yes",
        ),
        (
            "<details>no<summary>yes</summary><p>no</details><details open>also</details><dialog>no",
            "yes\nalso",
        ),
        (
            "<svg><title/><defs><text>no</text></defs><text>yes</text></svg><noscript><p>no</noscript>",
            "yes",
        ),
        ("<a hidden><div>no</a></div>yes", "yes"),
        ("<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>", "yes"),
    ],
)
def test_keeps_only_visible_text(source, expected):
    assert html_to_text(source) == expected


def test_renders_nested_lists_with_numbering_and_hanging_indents():
    source = "<ol start=9><li>nine<ul><li>a<br>b<li>c</ul><li><p>ten<p>more<li value=3>three</ol>"
    assert (
        html_to_text(source)
        == "9. nine\n   - a\n     b\n   - c\n10. ten\n\n    more\n3. three"
    )
    assert html_to_text("<ol reversed><li>b<li>a</ol>after") == "2. b\n1. a\n\nafter"


def test_table_cells_are_aligned():
    source = """before<table><caption>Stock</caption><tfoot><td colspan=2>Total of both<td>12
        <tbody><tr><td rowspan=2>茶葉<td>green<br>tea<td>5<tr><td>black<td>7
        <thead><th>Kind<th>Name<th>Qty</table>after"""
    assert html_to_text(source).splitlines() == [
        "before",
        "",
        "Stock",
        "Kind  Name     Qty",
        "茶葉  green    5",
        "      tea",
        "      black    7",
        "Total of both  12",
        "",
        "after",
    ]
    assert (
        html_to_text("<table>x<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f")
        == "x\na  b   c  f\n   dd  e"
    )


TAGS = "p div b a li ul ol dl dt dd table caption thead tr td th h1 pre br blockquote select option button body".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    source = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", html_to_text(source)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999>x",
        "<b>x</i>",
        "<tr><td>x",
    ],
)
def test_pathological_html_preserves_text_with_bounded_output_size(unit):
    text = html_to_text("<table><td>&#" + "9" * 5000 + unit * 10_000)
    assert text.count("x") == 10_000 and len(text) < 400_000


def test_extract_text_handles_edge_cases(spark):
    page = "<html LANG=fr><title> A &amp;\nB </title>same"
    sources = [
        None,
        "",
        page,
        page,
        "<meta http-equiv=Content-Language content=de>" + "<p>x" * 50_000,
    ]
    pages = with_conflicting_columns(
        make_texts_df(spark, sources).withColumnRenamed("text", "html"), "text", "title"
    )
    actual = [
        (row["text"], row["title"], row["declared_language"])
        for row in collect_records(extract_text(pages))
    ]
    assert actual == [
        *[("", None, None)] * 2,
        *[("same", "A & B", "fr")] * 2,
        ("\n\n".join("x" * 50_000), None, "de"),
    ]
    assert extract_text(pages.limit(0)).count() == 0


def test_sample_pages_keep_menus_and_footers_and_strip_code(spark, sample_tables):
    for page in collect_records(queries.page_texts(spark, sample_tables), "page_id"):
        assert (
            page["text"].startswith("- ")
            and "©" in page["text"]
            and page["declared_language"]
        )
        assert not re.search(r"track\(|margin:0|</?p>", page["text"])
