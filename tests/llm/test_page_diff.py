"""Tests for main-text extraction on synthetic HTML pages."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_row_counts, generate_text, with_conflicting_columns
from wardmart.llm import page_diff
from wardmart.llm.alignment import find_longest_common_subsequence
from wardmart.llm.markup import article_zone, extract_lines
from wardmart.llm.page_diff import extract_main_text
from wardmart.sources.scratch import create_local_relation


def run_extraction(spark, rows):
    pages_df = create_local_relation(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return extract_main_text(with_conflicting_columns(pages_df))


def make_plain_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article text."""
    lines = [
        f"Welcome to {site}",
        "We use cookies",
        *paragraphs,
        "Share this",
        f"© {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_finds_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths, lengths = lengths, [0]
        for j, right_line in enumerate(right):
            lengths.append(
                max(
                    prev_lengths[j] + (left_line == right_line),
                    prev_lengths[j + 1],
                    lengths[-1],
                )
            )
    positions = find_longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1]
    assert all(left[i] in remaining for i in positions)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a&amp;b &lt;i&gt;\n&#233;<b>c</b>d<br>e<P>1 < 2",
            ["a&b <i> écd", "e", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<header>site</header>loose<article><header><h1>h</h1></header>x</article>",
            ["h", "x"],
        ),
        (
            "<article>x<aside>a</aside><form>f</form><p class='ad-slot'>ad<p>y",
            ["x", "y"],
        ),
        ("<main>x</main><div id=comments><article>reader</article></div>", ["x"]),
        (
            "<form><nav>menu</nav><article>x<div class=ad>ad</div></article></form>",
            ["x"],
        ),
        ("<div class='has-sidebar shadow'>x<div class=sidebar>s</div></div>", ["x"]),
        (
            "<ul><li><a href=/>home</a><li><a href=/a>next</ul><p>see <a>this</a>",
            ["see this"],
        ),
        (
            "<p>a <span class=share>tweet</span>b <button>c</button>d<p hidden>e",
            ["a b", "d"],
        ),
        (
            "<div>ad</div><div><div><h1>h</h1>by</div><p>story</div>first!",
            ["h", "by", "story"],
        ),
        (
            "<p>a<select><option>b<option>c</select><svg><path/><text>d</text></svg>",
            ["a"],
        ),
        ("</div></p>x<p>y<a href='cut off", ["x", "y"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_extracts_article_lines_from_markup(html, expected):
    lines = extract_lines(html)
    zone = article_zone([line.zone for line in lines])
    assert [line.text for line in lines if line.zone == zone] == expected


@pytest.mark.parametrize("run_pages", [3, 128])
def test_removes_unmarked_boilerplate_regardless_of_batch_size(
    spark, monkeypatch, run_pages
):
    monkeypatch.setattr(page_diff, "RUN_PAGES", run_pages)
    # Pairs of adjacent pages share a last paragraph, and one article quotes a boilerplate line.
    articles = [
        [generate_text(n, 9), generate_text(n // 2 + 100, 5)] for n in range(30)
    ]
    articles[7] += ["We use cookies"]
    rows = [
        (
            n,
            f"https://Big.example/{n // 15}/{n:02}",
            make_plain_page(f"part {n // 15}", *article),
        )
        for n, article in enumerate(articles)
    ]
    rows += [
        (n, f"http://pair.example/{n}", make_plain_page("pair", generate_text(n, 3)))
        for n in (30, 31)
    ]
    expected = [*map(" ".join, articles), generate_text(30, 3), generate_text(31, 3)]
    assert collect_row_counts(
        run_extraction(spark, rows), "page_id", "text"
    ) == Counter(enumerate(expected))


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    texts = [
        f"{generate_text(n, 5)}<p>{'often' if n % 4 else 'seldom'}" for n in range(12)
    ]
    rows = [
        (n, f"//a.example/{n:02}", f"<article>{t}<p>Follow us")
        for n, t in enumerate(texts)
    ]
    expected = Counter((n, text.replace("<p>", " ")) for n, text in enumerate(texts))
    assert (
        collect_row_counts(run_extraction(spark, rows), "page_id", "text") == expected
    )


def test_edge_case_pages(spark):
    page = "<html lang='de-AT'><p>same<p>page"
    long_text = generate_text(1, 60_000)
    rows = [(1, "http://a.example/x", page)] * 2 + [
        (None, "http://a.example/x?again", page)
    ]
    rows += [
        (2, None, page),
        (3, "not an address", ""),
        (3, "http://a.example/y", None),
    ]
    rows += [(4, "http://a.example/z", long_text.replace(" ", "<div>"))]
    expected = {page: ("same page", "de-AT"), "": ("", None), None: ("", None)}
    assert collect_row_counts(run_extraction(spark, rows)) == Counter(
        (page_id, url, *expected.get(html, (long_text, None)))
        for page_id, url, html in rows
    )
    assert run_extraction(spark, []).isEmpty()
