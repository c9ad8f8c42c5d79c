"""Classify URLs using rules and a per-host tree of path templates, without Python UDFs.

Numbers and hexadecimal ids in a path are replaced with placeholders. The tree has no depth limit:
a branch keeps its literal segment only if its labels differ significantly from its siblings'. All
other branches merge into one wildcard, which pools their label counts for deeper levels. So
`/user/ann/spam` and `/user/bob/spam` can get `/*/*/spam` blocked even though neither is common.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labelgraph.llm.frames import ascii_lower, unpack_row, pack_row
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches a whole run of eight or more hexadecimal digits and hyphens, or any number.
PATH_VARIABLE_PATTERN = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{8,}+(?![A-Za-z])|[0-9]+"
# Matches script and style elements with their content, all other tags, and character references.
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
COUNT_COLUMNS = ("labelled", "unwanted")
SPLIT_KEY_COLUMNS = ["node", "level"]


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`.

    Path matching is case-sensitive; host matching ignores ASCII case.
    """

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeConfig:
    """Thresholds for splitting off a branch and for blocking a template.

    A branch needs at least `min_labelled` labels and an unwanted rate `min_z` standard errors from
    its siblings'. A template's rate is smoothed toward its host's with `smoothing` pseudo-counts,
    and the host's toward `prior`. A template is blocked at or above `max_purity`.
    """

    min_labelled: int = 5
    min_z: float = 3.0
    smoothing: float = 3.0
    prior: float = 0.1
    max_purity: float = 0.7


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule; ties go to the first listed."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
        domain = ascii_lower(lit(f".{rule.host}"))
        is_match = concat(lit("."), host).endswith(domain) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(is_match, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def is_low_quality(
    html: Column, min_letters: int = 200, min_letter_ratio: float = 0.6
) -> Column:
    """Flag crawled pages with little text or mostly symbols. Return null if `html` is null."""

    def has_too_few_letters(text: Column) -> Column:
        n_letters = length(text) - length(regexp_replace(text, r"\p{L}+", ""))
        return n_letters < greatest(lit(min_letters), min_letter_ratio * length(text))

    # Bind the stripped text through a one-element array so that it is computed only once.
    return transform(
        array(regexp_replace(html, MARKUP_PATTERN, "")), has_too_few_letters
    )[0]


def _sum_label_counts(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS)
    )


def _is_significant_branch(config: TreeConfig) -> Column:
    """Compare a branch with its siblings using a division-free two-proportion z-test."""
    n, unwanted, parent_n, parent_unwanted = (
        col(prefix + name).cast("double")
        for prefix in ("", "parent_")
        for name in COUNT_COLUMNS
    )
    difference = unwanted * parent_n - parent_unwanted * n
    scaled_variance = (
        parent_unwanted * (parent_n - parent_unwanted) * n * (parent_n - n)
    )
    is_significant = (
        difference * difference * parent_n > config.min_z**2 * scaled_variance
    )
    return (n >= config.min_labelled) & is_significant


def _find_next_splits(shapes: DataFrame, config: TreeConfig) -> DataFrame:
    """Find the significant branches per `node` and `level`, assuming all earlier levels merge."""
    segments = shapes.select(
        "node", *COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    branches = _sum_label_counts(
        segments.filter("labelled > 0"), [*SPLIT_KEY_COLUMNS, "segment"], ""
    )
    with_parent_counts = attach(
        branches,
        _sum_label_counts(branches, SPLIT_KEY_COLUMNS, "parent_"),
        SPLIT_KEY_COLUMNS,
        "inner",
    )
    return with_parent_counts.filter(_is_significant_branch(config)).select(
        *SPLIT_KEY_COLUMNS, "segment"
    )


def _repeat_wildcard(count: Column) -> Column:
    return repeat(lit(f"/{WILDCARD}"), count)


def _extend_templates(shapes: DataFrame, splits: DataFrame) -> DataFrame:
    """Extend each shape's `template` through its node's nearest split, or to the end if none."""
    nearest_splits = splits.groupBy("node").agg(F.min("level").alias("level"))
    at_split = attach(shapes, nearest_splits, ["node"]).withColumn(
        "segment", get("rest", "level")
    )
    with_literals = attach(
        at_split,
        splits.withColumn("literal", col("segment")),
        [*SPLIT_KEY_COLUMNS, "segment"],
    )
    n_merged = least("level", size("rest"))
    next_segment = when(col("segment").isNotNull(), coalesce("literal", lit(WILDCARD)))
    template = concat_ws(
        "/", concat("template", _repeat_wildcard(n_merged)), next_segment
    )
    remaining = F.slice("rest", n_merged + 2, size("rest"))
    updates = {
        "template": template,
        "rest": remaining,
        "node": xxhash64("host", template),
    }
    return with_literals.withColumns(updates).select(shapes.columns)


def learn_path_templates(urls: DataFrame, config: TreeConfig) -> DataFrame:
    """Learn a `template` and its smoothed `purity` per `host` and `shape` of the labelled URLs.

    Each iteration skips levels with no splits, so the number of iterations equals the number of
    literal segments in a template.
    """
    label_counts = urls.groupBy("host", "shape").agg(
        F.count("label").alias("labelled"), count_if("label").alias("unwanted")
    )
    segments = split("shape", "/")
    remaining = F.slice(segments, 2, size(segments))
    roots = label_counts.withColumns(
        {"template": lit(""), "rest": remaining, "node": xxhash64("host")}
    )
    shapes = materialize(roots, "shapes")
    while True:
        splits, n_splits = materialize_measured(
            _find_next_splits(shapes, config), "splits", F.count("*")
        )
        if not n_splits:
            break
        has_remaining = size("rest") > 0
        extended = _extend_templates(shapes.filter(has_remaining), splits)
        shapes = materialize(extended.union(shapes.filter(~has_remaining)), "templates")
    shapes = shapes.withColumn(
        "template", concat("template", _repeat_wildcard(size("rest")))
    )

    def smoothed_rate(prefix: str, prior: Column) -> Column:
        unwanted = col(f"{prefix}unwanted") + config.smoothing * prior
        return unwanted / (col(f"{prefix}labelled") + config.smoothing)

    templates = _sum_label_counts(shapes, ["host", "template"], "")
    purities = attach(
        templates, _sum_label_counts(shapes, ["host"], "host_"), ["host"], "inner"
    ).select(
        "host",
        "template",
        smoothed_rate("", smoothed_rate("host_", lit(config.prior))).alias("purity"),
    )
    return attach(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def classify_urls(
    df: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    config: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Add `host, path, rule, verdict, template, purity` columns based on each row's `url`.

    `is_unwanted` is the label, or null for rows that only need classifying. A matching rule takes
    precedence; otherwise the template's purity sets the verdict, so a host without labels is
    allowed. A URL that is null or lacks `://` gets an empty host and path. Duplicate rows are each
    counted. Paths are never truncated, and ties between equally long rules go to the first listed.
    Empty input returns an empty DataFrame. Existing columns with the added names are replaced.
    """
    path = extract_path(col("url"))
    urls = df.select(
        pack_row(),
        extract_host(col("url")).alias("host"),
        path.alias("path"),
        regexp_replace(path, PATH_VARIABLE_PATTERN, "{n}").alias("shape"),
        is_unwanted.cast("boolean").alias("label"),
    )
    rule = find_matching_rule(col("host"), col("path"), rules)
    learned_verdict = when(col("purity") >= config.max_purity, BLOCK).otherwise(ALLOW)
    classified = attach(
        urls, learn_path_templates(urls, config), ["host", "shape"]
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], learned_verdict)}
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )
