"""Tests for main text extraction by maximum subarray. The inline pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from labelgraph.llm import main_text, queries
from tests.llm.support import random_text, read, with_conflicting_columns
from tests.support import assert_rows_equal, column, collect_as_dicts, make_df

pytestmark = pytest.mark.side_by_side

A = random_text(1, 40)
B = random_text(2, 30)
C = random_text(3, 90)
MENU = "<ul>" + '<li><a href="/">Home page</a></li>' * 5 + "</ul>"


def expected_article_text(page):
    """Extract the article text from a sample page using its known template."""
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(block.replace("<b>", "")).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def strip_semantic_markup(page):
    """Replace article, nav, footer and div tags with divs that have no attributes."""
    return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[main_text.find_max_subarray(scores)]) == max(sums)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = [
        (
            page["page_id"],
            page["url"],
            expected_article_text(page["html"]),
            len(expected_article_text(page["html"])),
        )
        for page in read(sample_dir, "pages").to_pylist()
    ]
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_rates_fitted_on_labelled_pages_extract_articles_without_semantic_markup(
    spark, sample_dir
):
    rows = []
    for index, page in enumerate(read(sample_dir, "pages")["html"].to_pylist()):
        rows.append(
            (index % 2 == 0, strip_semantic_markup(page), expected_article_text(page))
        )
    pages = make_df(spark, "held_out boolean, html string, known string", *rows)

    def compute_accuracy(rates):
        results = collect_as_dicts(
            main_text.extract_main_text(pages.filter("held_out"), rates)
        )
        return sum(page["text"] == page["known"] for page in results) / len(results)

    assert (
        compute_accuracy(
            main_text.fit_token_rates(pages.filter("NOT held_out"), "known")
        )
        > 0.97
    )
    assert compute_accuracy({}) < 0.5


def test_job_generalizes_from_semantic_markup_to_pages_without_it(
    spark, sample_dir, tmp_path
):
    original_pages = read(sample_dir, "pages")["html"].to_pylist()
    rows = [
        (n, "", strip_semantic_markup(page) if n % 2 else page)
        for n, page in enumerate(original_pages)
    ]
    pages = make_df(spark, "page_id long, url string, html string", *rows)
    pq.write_table(pages.toArrow(), tmp_path / "pages.parquet")
    fitted_texts = column(
        queries.page_texts(spark, tmp_path).orderBy("page_id"), "text"
    )
    unfitted_texts = [main_text.extract_page_text(html, {}) for *_, html in rows]
    fitted_accuracy, unfitted_accuracy = (
        2
        * sum(
            text == expected_article_text(page)
            for text, page in [*zip(texts, original_pages)][1::2]
        )
        / len(rows)
        for texts in (fitted_texts, unfitted_texts)
    )
    assert fitted_accuracy > 0.97 and unfitted_accuracy < 0.5


def test_sparse_manual_labels_are_retained_by_sampling_and_override_class_name_heuristic(
    spark,
):
    def make_page(seed):
        return (
            f"<article><p>{random_text(seed, 40)}<div class=notice>{B}</div></article>"
        )

    rows = [
        (make_page(n), f"{random_text(n, 40)}\n{B}" if n < 5 else None)
        for n in range(3000)
    ]
    pages = make_df(spark, "html string, known string", *rows)
    assert main_text.extract_page_text(make_page(1), {}) == A
    assert (
        main_text.extract_page_text(
            make_page(1), main_text.fit_token_rates(pages, "known", 10)
        )
        == f"{A}\n{B}"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("just  words\n&amp; more&#33;", "just words & more!"),
        (
            "<p>un<b>break</b>able <i>x</i> <i>y</i>&nbsp;z<br>next",
            "unbreakable x y z\nnext",
        ),
        (
            "<p>a &lt;b&gt; &amp;amp; 1 < 2<!-- <p>no --><![if x]></p>",
            "a <b> &amp; 1 < 2",
        ),
        ('<title>t</title><style>p{}</style><script>x="<p>no"</script><p>yes', "yes"),
        (f"<nav>{MENU}</nav><footer>{A}</footer>", ""),
        (f"<div>{MENU}</div><div><p>{A}<p>{B}</div><div>{MENU}</div>", f"{A}\n{B}"),
        (
            f"<main><h1>T</h1><p>{A}<div class=adSlot>{B}</div><p>End</main>",
            f"T\n{A}\nEnd",
        ),
        (f"<article>{B}</article><div id=comments><article>{C}</article></div>", B),
        (
            f"<div class=cookie-bar><p>{C}</div><main><p>{B}<form><p>{A}</form></main>",
            B,
        ),
        (
            f"<form><div class='x has-sidebar'><h1>T</h1><p>{A}<aside>{B}</aside></form>",
            f"T\n{A}",
        ),
        (f"<article><p>{B}</article><article><h1>T</h1><p>{A}</article>", f"T\n{A}"),
        (
            f"<article><p hidden>no<p>{A}<ul><li>x<li>y</ul><table><td>1<td>2",
            f"{A}\nx\ny\n1\n2",
        ),
        (
            f"<header><h1>S</h1></header><main><header><h1><b>T</h1>by</header>{A}",
            f"T\n{A}",
        ),
        (f"<b><article><p>{A}</b></p></div><p>{B}</article>", f"{A}\n{B}"),
        (f"<div class=content-sidebar-wrap><article><h2>T</h2><p>{A}", f"T\n{A}"),
        (f"<h1>Site</h1><article class='post comments-open'><p>{A}</article>", A),
        (
            f"<main>{A}<section id=social-history>s</section><p id=market-share>m",
            f"{A}\ns\nm",
        ),
        (
            f"<article><h2 id=related-work>R</h2><h2 class=section-header>S</h2>{A}",
            f"R\nS\n{A}",
        ),
        (f"<article><div class=entry-header><h1>T</h1>by</div><p>{A}", f"T\n{A}"),
        (
            f"<article><p>{A}<pre>x <span class=hljs-comment># y</span></pre>",
            f"{A}\nx # y",
        ),
        (
            f"<p>{random_text(4, 9)}</p>{MENU}<p>{random_text(5, 9)}</p>",
            random_text(4, 9),
        ),
        (f"a&#{'9' * 5000};b&#xD800;", "a\ufffdb\ufffd"),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_only_article_text(page, expected):
    assert main_text.extract_page_text(page, {}) == expected


def test_preserves_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{C}</p>" * 5000
    pages = make_df(spark, "html string", None, "", "<", "<p>a", "<p>a", long_page)
    pages = with_conflicting_columns(pages).withColumn("text", lit(1))
    extracted_df = main_text.extract_main_text(pages, main_text.fit_token_rates(pages))
    assert extracted_df.columns == pages.columns
    assert column(extracted_df, "text") == [
        "",
        "",
        "<",
        "a",
        "a",
        "\n".join([C] * 5000),
    ]


def test_empty_input_returns_no_rows(spark):
    pages = make_df(spark, "html string")
    assert (
        main_text.extract_main_text(pages, main_text.fit_token_rates(pages)).collect()
        == []
    )
