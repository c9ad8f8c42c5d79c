"""Tests for URL rules and path templates. All URLs are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from labelgraph.llm import queries, url_filter
from tests.llm.support import ascii_lower, random_text, read, with_conflicting_columns
from tests.support import assert_rows_equal, column, collect_as_dicts, make_df

pytestmark = pytest.mark.side_by_side


def by_rules(url):
    """Compute a URL's expected host, path, matching rule and verdict in pure Python."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def apply_url_rules(spark, rows, rules=()):
    urls_df = with_conflicting_columns(make_df(spark, "url string, bad boolean", *rows))
    return url_filter.classify_urls(
        urls_df.withColumn("host", lit(1)), col("bad"), rules
    )


def test_url_verdicts_match_rules_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).drop("template", "purity")
    pages = read(sample_dir, "pages").to_pylist()
    assert_rows_equal(
        verdicts_df, [(page["page_id"], *by_rules(page["url"])) for page in pages]
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_urls_match_reference_implementation(spark):
    urls = [
        None,
        None,
        "",
        "a.net/x",
        "://",
        "x://NET/",
        "x://a.net",
        "x://a.net?/",
        "x://anet/",
    ]
    urls += ["x://É.Example.NET/en/#a", "x://example.net/EN/", "x://myexample.net/en/"]
    urls += ["x://a.net:80/", "x://a.org/fr/\n?y://b.net/", "x://example.com/de"]
    urls += ["x://example.com/de/" + "very/long/" * 20_000]
    result_df = apply_url_rules(spark, [(url, None) for url in urls], queries.URL_RULES)
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict"), list(map(by_rules, urls))
    )


def test_host_matching_is_case_insensitive(spark):
    urls = [("x://www.spam.test/Ads", None), ("x://SPAM.test/ads", None)]
    result_df = apply_url_rules(
        spark, urls, [url_filter.Rule("block", "Spam.Test", "/Ads")]
    )
    assert_rows_equal(
        result_df.select("path", "verdict"), [("/Ads", "block"), ("/ads", "allow")]
    )


def test_rule_with_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="'deny'"):
        apply_url_rules(spark, [], [url_filter.Rule("deny", "spam.test", "/")])


def test_templates_generalize_labels_to_unseen_urls(spark):
    names = [f"x{random_text(n, 1)}" for n in range(40)]
    labelled_rows = [(f"x://shop.test/item/{n}.html", n == 0) for n in range(60)]
    labelled_rows += [(f"x://shop.test/cart/{n * 7919:012x}", n > 1) for n in range(40)]
    labelled_rows += [(f"x://club.test/user/{name}/spam", True) for name in names]
    labelled_rows += [(f"x://club.test/user/{name}/posts", False) for name in names]
    labelled_rows += [(f"x://farm.test/{name}", True) for name in names]
    labelled_rows += [("x://small.test/a", True), ("x://small.test/a", True)]
    expected = {
        "x://shop.test/item/999.html": ("allow", "/item/*"),
        "x://shop.test/cart/abcdef012345": ("block", "/cart/*"),
        "x://club.test/user/newcomer/spam": ("block", "/*/*/spam"),
        "x://club.test/user/newcomer/posts": ("allow", "/*/*/posts"),
        "x://farm.test/never/seen": ("block", "/*/*"),
        "x://farm.test/ok/page": ("allow", "/*/*"),
        "x://small.test/b": ("allow", "/*"),
        "x://other.test/cart/abcdef012345": ("allow", "/*/*"),
    }
    rules = [url_filter.Rule("allow", "farm.test", "/ok/")]
    rows = collect_as_dicts(
        apply_url_rules(spark, labelled_rows + [(url, None) for url in expected], rules)
    )
    unlabelled_rows = [row for row in rows if row["bad"] is None]
    assert len(rows) == len(labelled_rows) + len(expected)
    assert {
        row["url"]: (row["verdict"], row["template"]) for row in unlabelled_rows
    } == expected


def reference_templates(rows, prefix=""):
    """Yield `(url, label, template)` for each `(segments, label, url)`, building the tree recursively."""
    labels_by_segment = defaultdict(list)
    for segments, label, url in rows:
        if not segments:
            yield url, label, prefix
        elif label is not None:
            labels_by_segment[segments[0]].append(label)
    children = defaultdict(list)
    for (segment, *rest), label, url in (row for row in rows if row[0]):
        labels = labels_by_segment.get(segment, [])
        sibling_labels = [
            value
            for name, values in labels_by_segment.items()
            if name != segment
            for value in values
        ]
        pooled_rate = sum(labels + sibling_labels) / max(
            len(labels + sibling_labels), 1
        )
        is_significant = (
            len(labels) >= 5
            and sibling_labels
            and (
                abs(
                    sum(labels) / len(labels)
                    - sum(sibling_labels) / len(sibling_labels)
                )
                > 3.000001
                * math.sqrt(
                    pooled_rate
                    * (1 - pooled_rate)
                    * (1 / len(labels) + 1 / len(sibling_labels))
                )
            )
        )
        children[segment if is_significant else "*"].append((rest, label, url))
    for child_segment, child_rows in children.items():
        yield from reference_templates(child_rows, f"{prefix}/{child_segment}")


def test_template_trees_of_any_depth_match_recursive_reference(spark):
    rng, rows, expected = random.Random(1), [], []
    for host in ("a.test", "b.test"):
        paths = [
            rng.choices("xxyz", k=rng.choice([0, 1, 3, 12, 12, 13])) for _ in range(900)
        ]
        true_labels = (
            path[11:12] == ["z"] or path[1:3] == ["y", "x"] for path in paths
        )
        noisy_labels = [
            rng.choice([None, not is_bad, *[is_bad] * 12]) for is_bad in true_labels
        ]
        urls = ["/".join([f"x://{host}", *path]) for path in paths]
        rows += zip(urls, noisy_labels)
        assignments = list(reference_templates(list(zip(paths, noisy_labels, urls))))
        labels_by_template = defaultdict(list)
        for _, label, template in assignments:
            for key in (template, None) if label is not None else ():
                labels_by_template[key].append(label)
        prior = (sum(labels_by_template[None]) + 0.3) / (
            len(labels_by_template[None]) + 3
        )
        for url, _, template in assignments:
            purity = (sum(labels_by_template[template]) + 3 * prior) / (
                len(labels_by_template[template]) + 3
            )
            expected.append(
                (url, template, purity, "block" if purity >= 0.7 else "allow")
            )
    assert any(
        row[1].split("/")[12:] == ["z"] and row[3] == "block" for row in expected
    )
    assert_rows_equal(
        apply_url_rules(spark, rows).select("url", "template", "purity", "verdict"),
        expected,
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [
        url_filter.Rule("block", "a.test", "/"),
        url_filter.Rule("allow", "test", "/ab"),
    ]
    host, path = lit("a.test"), lit("/ab")
    verdicts = (
        url_filter.find_matching_rule(host, path, ordering).verdict
        for ordering in (rules, rules[::-1])
    )
    assert spark.range(1).select(*verdicts).first() == ("block", "allow")


def test_pages_with_little_text_or_mostly_symbols_are_low_quality(spark):
    text = random_text(1, 100)
    pages = [
        None,
        "",
        f"<p>{text}",
        f"<script>{text}",
        f"<p>{text.replace(' ', ' %%% ')}",
    ]
    labels_df = make_df(spark, "html string", *pages).withColumn(
        "x", url_filter.is_low_quality(col("html"))
    )
    assert column(labels_df, "x") == [None, True, False, True, True]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, []).collect() == []
