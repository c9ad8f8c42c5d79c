"""Detect benchmark contamination in documents with a prefix-filtered set join and no Python UDFs.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span that contains enough of them must contain one of the window's rarest shingles, called its
prefix, so only prefix shingles are joined with the documents. Each match determines a candidate
span, which is compared with the window word by word if it falls within the document.

Before any shuffle, document shingles are prefiltered with a fixed-size broadcast bitmap. It admits
few false positives, regardless of corpus and benchmark size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    unhex,
    when,
    xxhash64,
)

from labelgraph.llm.frames import ascii_lower, row_key, drop_rejected_rows
from labelgraph.operators.joins import attach, salted_join
from labelgraph.runtime import materialize

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The bitmap has at most 2**BITMAP_ROW_BITS rows of 64 bits each.
BITMAP_ROW_BITS = 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching benchmark windows and flagging documents as contaminated.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where at least `containment_percent` of its shingles appear at the expected offsets, so
    the default requires an exact match. A document is contaminated if matches cover at least one
    word and at least `hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment_percent: int = 100
    hit_percent: int = 5


def extract_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return array_remove(split(ascii_lower(coalesce(text, lit(""))), SEPARATORS), "")


def _hash_shingle(rule: ContaminationConfig) -> Column:
    """Hash the `width` elements of `words` starting at `position`."""
    words = [
        when(col("width") > i, get("words", col("position") + i))
        for i in range(rule.shingle_words)
    ]
    return xxhash64(*words)


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Build the distinct sliding windows (`item_id, words`), with a content hash as `window_id`."""
    items = benchmark.select(
        col("item_id").cast("string"), extract_words(col("text")).alias("all_words")
    ).filter(size("all_words") > 0)
    last_start = greatest(size("all_words") - rule.window_words + 1, lit(1))
    return (
        items.withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "item_id",
            F.slice("all_words", col("start"), rule.window_words).alias("words"),
        )
        .distinct()
        .withColumn("window_id", unhex(md5(array_join("words", " "))))
        .withColumn("width", least(size("words"), lit(rule.shingle_words)))
    )


def _flag_candidate_shingles(shingles: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a `passes` flag that is true for all shingles in `targets` and a few false positives."""
    row_index = shiftrightunsigned("shingle", 64 - BITMAP_ROW_BITS)
    bitmask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = targets.groupBy(row_index.alias("bitmap_row")).agg(
        bit_or(bitmask).alias("bits")
    )
    joined = shingles.join(broadcast(bitmap), row_index == col("bitmap_row"), "left")
    return joined.withColumn(
        "passes", coalesce("bits", lit(0)).bitwiseAND(bitmask) != 0
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    n_shingles = size("words") - col("width") + 1
    shingles = (
        windows.select("window_id", "words", "width")
        .distinct()
        .withColumn("position", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn("shingle", _hash_shingle(rule))
    )
    counts = (
        _flag_candidate_shingles(corpus, shingles)
        .filter("passes")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        "count", "shingle", "position"
    )
    min_matches = ceil(n_shingles * rule.containment_percent / 100)
    return (
        attach(shingles, counts, ["shingle"])
        .withColumns({"rank": row_number().over(by_frequency), "needed": min_matches})
        .filter(col("rank") <= n_shingles - col("needed") + 1)
        .selectExpr(
            "shingle", "window_id", "words AS window", "position AS offset", "needed"
        )
    )


def _find_occurrences(
    candidates: DataFrame, prefixes: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return `row_key, window_id, start, end` for each occurrence of a window in a document."""
    start = col("position") - col("offset")
    length = size("window")
    span = F.slice("nearby", start - col("nearby_start") + 1, length)
    width = least(length, lit(rule.shingle_words))
    matching_positions = F.filter(
        sequence(lit(1), length - width + 1),
        lambda i: F.slice(span, i, width) == F.slice("window", i, width),
    )
    within_bounds = (start >= 0) & (start + length <= col("n_words"))
    return (
        salted_join(
            candidates.filter("passes"), prefixes, "shingle", spread_by="row_key"
        )
        .filter(when(within_bounds, size(matching_positions) >= col("needed")))
        .select(
            "row_key", "window_id", start.alias("start"), (start + length).alias("end")
        )
        .distinct()
    )


def _hits(occurrences: DataFrame) -> DataFrame:
    """Count the words covered by at least one occurrence (`n_hit`) in each matched document."""
    preceding = (
        Window.partitionBy("row_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    coverage = occurrences.select("row_key", newly_covered.alias("newly_hit"))
    return coverage.groupBy("row_key").agg(F.sum("newly_hit").alias("n_hit"))


def _collect_matched_items(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the sorted `item_ids` of the windows found in each matched document.

    Windows that belong to the same items form an equivalence class, and documents that match the
    same classes share one item list. An instruction common to many items and documents is thus
    joined to those items once per set of classes rather than once per document.
    """
    window_items = windows.select("window_id", "item_id")
    item_hashes = (F.hex(bit_xor(xxhash64(lit(seed), "item_id"))) for seed in (0, 1))
    classes = window_items.groupBy("window_id").agg(
        concat_ws(" ", *item_hashes).alias("class")
    )
    class_items = (
        attach(window_items, classes, ["window_id"], "inner")
        .drop("window_id")
        .distinct()
    )
    doc_classes = materialize(
        attach(occurrences, classes, ["window_id"], "inner")
        .groupBy("row_key")
        .agg(sort_array(collect_set("class")).alias("classes"))
        .withColumn("mix", unhex(md5(array_join("classes", ",")))),
        "quotes",
    )
    class_sets = doc_classes.select("mix", explode("classes").alias("class")).distinct()
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    item_lists = (
        salted_join(class_sets, class_items, "class", spread_by="mix")
        .groupBy("mix")
        .agg(item_ids)
    )
    return attach(doc_classes, item_lists, ["mix"], "inner").select(
        "row_key", "item_ids"
    )


def _measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> list[DataFrame]:
    """Return the per-row contamination results, plus the underlying occurrences and windows."""
    windows = materialize(_build_benchmark_windows(benchmark, rule), "windows")
    widths = sorted({rule.shingle_words, *windows.agg(collect_set("width")).first()[0]})
    corpus = (
        docs.select(row_key(), extract_words(col("text")).alias("words"))
        .withColumn("width", explode(lit(widths)))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("shingle", _hash_shingle(rule))
    )
    prefixes = materialize(_select_prefix_shingles(windows, corpus, rule), "prefixes")

    # Always keep one row per document to carry its word count.
    is_first = (coalesce("position", lit(0)) == 0) & (col("width") == widths[0])
    context_start = greatest(col("position") - rule.window_words + 1, lit(0))
    context_words = F.slice("words", context_start + 1, 2 * rule.window_words - 1)
    candidates = materialize(
        _flag_candidate_shingles(corpus, prefixes)
        .filter(col("passes") | is_first)
        .select(
            "row_key",
            "position",
            "shingle",
            "passes",
            is_first.alias("is_first"),
            size("words").cast("long").alias("n_words"),
            context_start.alias("nearby_start"),
            when(col("passes"), context_words).alias("nearby"),
        ),
        "sightings",
    )
    occurrences = materialize(
        _find_occurrences(candidates, prefixes, rule), "occurrences"
    )
    word_counts = candidates.filter("is_first").select("row_key", "n_words")
    n_hit = coalesce("n_hit", lit(0))
    results = attach(word_counts, _hits(occurrences), ["row_key"]).select(
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
    return [results, occurrences, windows]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Measure the overlap of each row in `docs` (`doc_id, text`) with a benchmark.

    Returns `doc_id, n_words, n_hit, item_ids, contaminated`. `n_hit` counts the words covered by
    matching windows from `benchmark` (`item_id, text`). `item_ids` lists the distinct matched
    items as sorted strings; items with a null id count towards `n_hit` but are not listed.

    A null text has no words. Each row is evaluated on its own full text, regardless of length,
    even if ids are null or duplicated. Empty input produces empty output, an empty benchmark
    matches nothing, and other columns are ignored.
    """
    results, *match_details = _measure_contamination(docs, benchmark, rule)
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    with_items = attach(results, _collect_matched_items(*match_details), ["row_key"])
    return with_items.select(
        "row_key.doc_id", "n_words", "n_hit", item_ids, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged, including duplicates."""
    return drop_rejected_rows(
        docs, _measure_contamination(docs, benchmark, rule)[0].filter("contaminated")
    )
