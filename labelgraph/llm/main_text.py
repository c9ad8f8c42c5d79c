"""Extract main text from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each token kind belongs to an article.
Words are scored by that probability and tags by its logarithm, so words are positive and tags
negative: `<p>` has a negligible penalty, while a tag that is rare in articles cancels out several
words. A single linear scan then finds the span with the highest total score.

Token features include the surrounding markup: whether the page marks the token as article
content, and whether tags or class/ID names indicate boilerplate. These are soft signals that the
labels can outweigh.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, product, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from labelgraph.llm.frames import limit_arrow_batch_size
from labelgraph.llm.markup import FRAMED, HINT, NAMED, PLAIN, Token, tokenize_html

# Token zones: inside the marked article, outside it, or on a page with no marked article.
INSIDE = "inside"
BESIDE = "beside"
UNMARKED = "unmarked"

# Block-level tags used for prose.
PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
# Pseudocount and minimum mixture weight of the prior. These limit overfitting, since the labelled
# pages may all come from a few templates.
PRIOR_TOKENS = 20
PRIOR_RATE = 0.2

# Wildcard kind covering all words with a given zone and cue. Below this rate, those words count as
# embedded boilerplate, such as an advert, and are dropped even in the middle of an article.
ALL_WORDS, INSET_RATE = "", 0.05

# Article probabilities keyed by (zone, cue, kind).
TokenRates = Mapping[tuple[str, str, str], float]


def _prior_probability(zone: str, cue: str, kind: str) -> float:
    """Return the prior probability that a token belongs to an article."""
    block_tag, _, subtype = kind.partition(" ")
    if cue in (NAMED, FRAMED) and (kind == ALL_WORDS or subtype in ("text", "link")):
        return 0.01
    if zone != UNMARKED:
        return 0.95 if zone == INSIDE else 0.02
    if kind == ALL_WORDS or block_tag in PROSE_TAGS or subtype == "text":
        return 0.2 if cue == HINT else 0.9
    return 0.05


def _assign_zones(tokens: list[Token]) -> list[str]:
    default_zone = BESIDE if any(token.marked for token in tokens) else UNMARKED
    return [INSIDE if token.marked else default_zone for token in tokens]


def _get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, keyed by line number."""
    text_tokens = (token for token in tokens if token.text)
    block_texts = {
        line: " ".join("".join(token.text for token in block).split())
        for line, block in groupby(text_tokens, lambda token: token.line)
    }
    return {line: text for line, text in block_texts.items() if text}


def _label_tokens(tokens: list[Token], main_text: str | None) -> list[bool]:
    """Return whether each text or tag token belongs to the article.

    Uses the ground-truth `main_text` if available and falls back to the page's markup.
    """
    if main_text is None:
        return [t.marked and (t.text is None or t.cue in (PLAIN, HINT)) for t in tokens]
    expected_texts = {" ".join(line.split()) for line in main_text.splitlines()}
    matched_lines = {
        line
        for line, text in _get_block_texts(tokens).items()
        if text in expected_texts
    }
    span = range(min(matched_lines), max(matched_lines) + 1) if matched_lines else ()
    return [
        token.line in (span if token.text is None else matched_lines)
        for token in tokens
    ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, positives = Counter(), Counter()
    for batch in batches:
        for html, main_text in zip(batch["html"], batch["main_text"]):
            tokens = tokenize_html(html.as_py() or "")
            labels = _label_tokens(tokens, main_text.as_py())
            if not any(labels):
                continue
            for token, zone, label in zip(tokens, _assign_zones(tokens), labels):
                weight = 1 if token.text is None else token.words
                kinds = [token.kind] if token.text is None else [token.kind, ALL_WORDS]
                # Also count tokens without their zone and cue to cover pages with less markup.
                contexts = {(zone, token.cue), (UNMARKED, token.cue), (UNMARKED, PLAIN)}
                for context, kind in product(contexts, kinds):
                    totals[*context, kind] += weight
                    positives[*context, kind] += weight * label
    if totals:
        columns = [
            *map(list, zip(*totals)),
            list(totals.values()),
            [positives[key] for key in totals],
        ]
        yield pa.record_batch(columns, names=["zone", "cue", "kind", "seen", "inside"])


def fit_token_rates(
    pages: DataFrame, label_col: str | None = None, sample_size: int = 5000
) -> TokenRates:
    """Estimate the article probability of each token kind from about `sample_size` pages.

    `label_col` optionally names a column with ground-truth text for some pages, one block per line.
    If any pages are labelled, only those are sampled. Otherwise, labels are inferred for pages
    whose markup identifies the article. The number of token kinds is fixed, so the result is small.
    """
    label = col(label_col) if label_col else lit(None).cast("string")
    n_pages, n_labelled = pages.agg(count("*"), count(label)).first()
    is_sampled = (
        pmod(xxhash64("html"), lit((n_labelled or n_pages) // sample_size + 1)) == 0
    )
    sample = pages.filter(
        is_sampled & label.isNotNull() if n_labelled else is_sampled
    ).select(make_valid_utf8("html").alias("html"), label.alias("main_text"))
    counts = sample.mapInArrow(
        _count_tokens, "zone string, cue string, kind string, seen long, inside long"
    )
    rates = {}
    for *key, n_total, n_positive in (
        counts.groupBy("zone", "cue", "kind").sum().collect()
    ):
        prior = _prior_probability(*key)
        smoothed_rate = (n_positive + PRIOR_TOKENS * prior) / (n_total + PRIOR_TOKENS)
        rates[*key] = PRIOR_RATE * prior + (1 - PRIOR_RATE) * smoothed_rate
    return rates


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def extract_page_text(html: str | None, rates: TokenRates) -> str:
    """Return the text of blocks overlapping the top-scoring span, minus embedded boilerplate."""

    def get_rate(*key: str) -> float:
        return rates.get(key) or _prior_probability(*key)

    def score_token(token: Token, zone: str) -> float:
        rate = get_rate(zone, token.cue, token.kind)
        return math.log(rate) if token.text is None else rate * token.words

    tokens = tokenize_html(html or "")
    candidates = [
        (token, zone)
        for token, zone in zip(tokens, _assign_zones(tokens))
        if token.text is None
        or token.cue == PLAIN
        or get_rate(zone, token.cue, ALL_WORDS) > INSET_RATE
    ]
    best_span = candidates[find_max_subarray(starmap(score_token, candidates))]
    span_lines = (
        range(best_span[0][0].line, best_span[-1][0].line + 1) if best_span else ()
    )
    return "\n".join(
        _get_block_texts(
            token for token, _ in candidates if token.line in span_lines
        ).values()
    )


def extract_main_text(pages: DataFrame, rates: TokenRates) -> DataFrame:
    """Add a `text` column with the article extracted from each row's `html`, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, and whitespace within a block is collapsed.
    Null or empty pages and pages without an article produce an empty string. If spans tie on score,
    the first is used. Pages are parsed in full regardless of length or nesting depth. All rows are
    preserved, so empty input produces empty output. An existing `text` column is replaced.
    """

    def extract(html_batch):
        return pa.array(
            [extract_page_text(html.as_py(), rates) for html in html_batch], pa.string()
        )

    text = arrow_udf(extract, "string")(make_valid_utf8("html"))
    return limit_arrow_batch_size(pages).withColumn("text", text)
