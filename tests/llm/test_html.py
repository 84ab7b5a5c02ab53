"""Test HTML-to-text rendering against hand-written layouts. The malformed markup is synthetic."""

import re
import time
from itertools import count, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.html_text import extract_text, render
from tests.llm.support import create_df
from tests.support import collect_row_counts

LAYOUT_CASES = {
    # Block elements and whitespace
    "<h1>Title</h1><p>one\n two<p>a<b>b</b> <i>c</i><div>d</div><div>e</div>": (
        "Title\n\none two\n\nab c\n\nd\ne"
    ),
    "a<br>b<br><br>c</br>d</p>e<hr>f": "a\nb\n\nc\nd\n\ne\n\nf",
    "x<pre>\n  if a &lt; b:\r\n\n\t<b>go</b></pre>y": "x\n\n  if a < b:\n\n\tgo\n\ny",
    "<blockquote><p>a<p>b</blockquote>": "> a\n>\n> b",
    "1 < 2 &amp;&nbsp;&nbsp;&copy &#x1F600; &bogus; <a title='a>b' href=x>c</a>": (
        "1 < 2 &  © 😀 &bogus; c"
    ),
    # Visibility
    "<!DOCTYPE html><head><title>t</title><style>p{}</style><script>'</p>'</script>seen": "seen",
    "a<!-- <p>b --><template><p>c</template><noscript>d</noscript><svg><title/></svg>e": "ade",
    "Name<input value='A &amp; B'><input placeholder=City><input type=PASSWORD value=x>"
    "<input type=radio value=y><input type=submit><button>Go</button>": "Name A & B City Submit Go",
    "a<svg><text>la<tspan>bel</tspan></text><text>two</text></svg>b": "a label two b",
    "<p hidden>a<p style='DISPLAY: none'>b<p>c<input type=hidden value=d><dialog>e</dialog>": "c",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<style>.ad, #x, p.y{display:none} @media print{b{display:none}}</style>"
    "<i class='big ad'>1</i><i id=x>2</i><i class=y>3</i><b>4</b><p class=y>5": "34",
    "<style media=print>b{display:none}</style><b>a</b>": "a",
    "<template><style>b{display:none}</style></template><b>a</b>": "a",
    "<style>#a{display:none} i{display:none!important}</style>"
    "<b id=a style='display:inline'>1</b><i style='display:inline'>2</i>": "1",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d": "a\nc\nd",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    # Lists
    "x<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value=1>f</ol><li hidden>g</ul>y": (
        "x\n\n- a\n- b\n  c\n  9. d\n  10. e\n  1. f\n\ny"
    ),
    "<ol reversed><li>a<li>b</ol><ol type=A start=26><li>c<li>d<li value=0>e</ol>": (
        "2. a\n1. b\n\nZ. c\nAA. d\n0. e"
    ),
    "<ol type=i start=1994><li>a<li type=I>b<li value=4000>c": "mcmxciv. a\nMCMXCV. b\n4000. c",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    # Tables
    "<table><caption>Eyes<tfoot><tr><td>sum<td>3<thead><th>side<th>n<tbody><td>왼쪽 눈<td>12": (
        "Eyes\nside    | n\n왼쪽 눈 | 12\nsum     | 3"
    ),
    "<table><tr><td rowspan=2>a<td>b<br>bbb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": (
        "a | b   | c\n  | bbb\n  | d   | e\nf       | g"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c</table></table>": "stray\n\na | b | c",
    "<table><tbody><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><td>e<td>f": (
        "a | b\n  | c\n  | d\ne | f"
    ),
    "<table><td>menu<td><table><td><table><td><table><td>a<td>b": "menu\n\na | b",
    "<ol><font><li><table><td>a<td>b<tr><td>cc<td>d</table><li>e": "1. a  | b\n   cc | d\n2. e",
    # Malformed markup
    "<b><p>one</b> two</p></div></td><td>three": "one two\n\nthree",
    "<h1>a<h2>b</h1>c<p><b>d<p>e<!-- never closed": "a\n\nb\n\nc\n\nd\n\ne",
    "a<a href='never closed>b": "a",
}


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_render_matches_expected_layout(html, text):
    assert render(html) == text


STYLED_HTML = (
    "<html lang=en><body class=home><div id=tabs>"
    "<p class='active tab'>a <b>b</b><p class=tab data-Kind='x y'>c</div><b>d</b>"
)
VISIBLE_TEXT_BY_STYLESHEET = {
    ".tab{display:none} .tab.active{display:block}": "a b d",
    ".tab{display:none} .active{display:block}": "a b d",
    ".active{display:block} .tab{display:none}": "d",
    "#tabs P{display:block} .tab.active{display:none}": "a b c d",
    "#tabs p{display:block} p{display:none ! important}": "d",
    "div b{display:none}": "a c d",
    "div>b{display:none}": "a b c d",
    "html[lang=en] > .home > b, div > * > b{display:none}": "a c",
    '[DATA-kind="x y"]{visibility:hidden}': "a b d",
    "b{display:inline;display:none} .TAB{display:none}": "a c",
    "p:hover, p + p, > p, b{display:none}": "a c",
    "body{display:none}": "a b c d",
    "p{display:none} @media screen and (min-width:40em){.active{display:block}}": "a b d",
    "@media (max-width:40em){@media all{p{display:none}} div{display:none}} b{display:none}": "a c",
    "<!-- @import 'a'; /* p{ */ b{display:none} -->": "a c",
}


@pytest.mark.parametrize(("sheet", "seen"), VISIBLE_TEXT_BY_STYLESHEET.items())
def test_css_cascade_determines_visibility(sheet, seen):
    assert render(f"<style>{sheet}</style>{STYLED_HTML}").split() == seen.split()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"{}[]=>.#*,;'\" p", "@media", "display:block"]), max_size=30
    )
)
def test_malformed_css_without_hiding_rules_preserves_text(parts):
    assert render(f"<style>{''.join(parts)}</style>{STYLED_HTML}").split() == [*"abcd"]


TAGS = "p div b a ul ol li dl dd table tr td caption tbody pre h1 br blockquote select option"
MARKUP_TOKENS = [f"<{slash}{tag}>" for tag in TAGS.split() for slash in ("", "/")] + [
    "<td colspan=2>",
    None,
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.sampled_from(MARKUP_TOKENS), max_size=60))
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(parts):
    html = "".join(part or f"w{index} " for index, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "&#" + "9" * 5_000]
)
def test_deeply_nested_pages_render_without_truncation(opening):
    assert render(f"{opening} word " * 3_000).count("word") == 3_000


@pytest.mark.parametrize("opening", ["<font size=2>", "<div>", "<span><b></i>"])
def test_thousands_of_unclosed_tags_do_not_change_output(opening):
    snippets = [
        "<div hidden><p>unseen</p></div>",
        *(html for html in LAYOUT_CASES if "<ol" in html),
    ]
    snippets += [
        html for html in LAYOUT_CASES if "<table>" in html or "<style>." in html
    ]
    for html in snippets:
        assert render(opening * 5_000 + html) == render(html)


CELL_SPANS = st.tuples(
    st.sampled_from([1, 1, 2, 3, 100]), st.sampled_from([1, 1, 1, 0, 2, 3])
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(CELL_SPANS, max_size=5), max_size=7))
def test_cell_positions_match_reference_grid(rows):
    occupied, columns, html = set(), {}, "<table>"
    for row_index, row in enumerate(rows):
        html, end = f"{html}<tr>", 0
        for colspan, rowspan in row:
            start = next(
                column for column in count(end) if (row_index, column) not in occupied
            )
            end, text = start + colspan, f"w{len(columns)}" + "x" * (len(html) % 7)
            occupied.update(
                product(
                    range(row_index, row_index + (rowspan or len(rows))),
                    range(start, end),
                )
            )
            html += f"<td colspan={colspan} rowspan={rowspan}>{text}"
            columns[text] = start, end

    lines = [list(re.finditer(r"\w+", line)) for line in render(html).splitlines()]
    assert list(map(len, lines)) == [len(row) for row in rows if row]
    offsets = {word[0]: word.span() for line in lines for word in line}
    assert list(offsets) == list(columns)
    for cell, other in product(columns, repeat=2):
        assert (columns[cell][0] < columns[other][0]) == (
            offsets[cell][0] < offsets[other][0]
        )
        assert (
            columns[cell][1] > columns[other][0]
            or offsets[cell][1] + 3 <= offsets[other][0]
        )


def test_large_colspan_and_wrapped_cells_stay_aligned():
    colspan_lines = render(
        f"<table><td colspan=100>a<td>end<tr>{'<td>b' * 100}<td>end"
    ).splitlines()
    assert [line.index("end") for line in colspan_lines] == [400, 400]

    wrapped_lines = render(f"<table><td>{'word ' * 40}<td>a<tr><td>y<td>b").splitlines()
    full_line = " ".join(["word"] * 16)
    remainder = " ".join(["word"] * 8)
    assert wrapped_lines == [f"{full_line} | a", full_line, remainder, f"{'y':79} | b"]


@pytest.mark.parametrize(
    "html",
    [
        "<table>" + "<tr><td rowspan=9999>word" * 4_000,
        f"<table><td>{'x' * 9_999}<td>a" + "<tr><td>y<td>word" * 4_000,
        "<table><td>word<td>" * 4_000,
    ],
    ids=["row spans", "one long word", "nested"],
)
def test_table_padding_is_bounded(html):
    text = render(html)
    assert len(text) < len(html) and text.count("word") == 4_000


@pytest.mark.parametrize(
    "selector", ["div .c{n}", ".c{n} b", ".all.c{n}", "div > .c{n} > *"]
)
def test_render_time_scales_linearly_with_css_rule_count(selector):
    def time_render(size: int) -> float:
        rules = "".join(
            f"{selector.format(n=n)}{{display:none}}" for n in range(1, size)
        )
        body = "".join(
            f"<div><p class='all c{n}'><b>w{n}</b></div>" for n in range(size)
        )
        start_time = time.process_time()
        assert render(f"<style>{rules}</style>{body}") == "w0"
        return time.process_time() - start_time

    assert time_render(8_000) < 4 * 16 * time_render(500)


def test_extract_text_overwrites_existing_text_column_for_all_rows(spark):
    pages_df = create_df(
        spark, "pages", [(1, "u", "<p>a"), (1, "u", "<p>a"), (None,), (2, "u", "")]
    )
    result_df = extract_text(
        pages_df.withColumnsRenamed({"url": "TEXT", "key": "a.`b"})
    )
    assert collect_row_counts(result_df, "page_id", "text") == {
        (1, "a"): 2,
        (None, ""): 1,
        (2, ""): 1,
    }
