"""Exact name search that returns ranked lexicon candidates for any number of names.

Input names are distinct, cleaned `entity_type, name` rows. A name matches a synonym of the same
type when one's word set is a subset of the other's or, with prefix search, when the synonym
starts with the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from labelgraph.functions import ColumnOrName, prevent_filter_pushdown
from labelgraph.functions.text import (
    clean_name,
    edit_distance,
    has_text,
    render_template,
    word_set,
)
from labelgraph.operators.joins import attach, apply_bloom_filter
from labelgraph.operators.ordering import first_row, top_k_per_key
from labelgraph.schemas import NAME_KEY

MAX_CANDIDATES = 30
STRINGS_PER_SLICE = 20_000

SYNONYM = ["synonym", "entity_type"]
WORD = ["word", "entity_type"]
BY_NAME = ["name", "entity_type"]


def _clean_column(rows: DataFrame, column: str) -> DataFrame:
    cleaned = rows.withColumn(column, prevent_filter_pushdown(clean_name(column)))
    return cleaned.filter(has_text(column) & col("entity_type").isNotNull())


def get_distinct_names(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Return the distinct cleaned names in `columns`, which maps entity types to name columns."""
    names_by_type = map_from_arrays(lit(list(columns)), array(*columns.values()))
    return _clean_column(
        rows.select(explode(names_by_type).alias(*NAME_KEY)), "name"
    ).distinct()


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Clean synonyms the same way as names and drop those that end up empty."""
    return _clean_column(lexicon, "synonym")


def word_matches(
    names: DataFrame,
    synonyms: DataFrame,
    strings_per_slice: int = STRINGS_PER_SLICE,
    contained: Column | bool = True,
) -> DataFrame:
    """Return `name, synonym` pairs where one word set contains the other. May include duplicates.

    A subset shares all its words with its superset, so one word is enough as the join key: the
    one that is rarest on the other side. Only strings with no rarer word join on a common one,
    and these skewed keys are salted into slices to spread them across tasks. `contained` can be
    a condition on `is_name` that restricts which side is the subset.
    """
    strings = names.selectExpr("name AS text", "entity_type", "true AS is_name").union(
        synonyms.selectExpr(*SYNONYM, "false")
    )
    words = strings.withColumn("word", explode(word_set("text")))
    word_counts = words.groupBy(*WORD).agg(
        expr("count_if(is_name) AS n_names"),
        expr("count_if(NOT is_name) AS n_synonyms"),
    )
    words_with_counts = attach(
        words, word_counts.filter("n_names > 0 AND n_synonyms > 0"), WORD
    ).selectExpr(
        *words.columns,
        "coalesce(if(is_name, n_names, n_synonyms), 0) AS n_here",
        "coalesce(if(is_name, n_synonyms, n_names), 0) AS n_across",
    )
    rarest_words = words_with_counts.groupBy(*strings.columns).agg(
        expr("min(struct(n_across, word)) AS rarest")
    )
    subsets = rarest_words.filter((col("rarest.n_across") > 0) & contained).selectExpr(
        "rarest.word",
        "entity_type",
        "NOT is_name AS is_name",
        "text AS part",
        f"explode(sequence(0, rarest.n_across DIV {strings_per_slice})) AS slice",
    )
    supersets = words_with_counts.filter("n_here > 0").selectExpr(
        *WORD,
        "is_name",
        "text AS whole",
        f"pmod(xxhash64(text), n_here DIV {strings_per_slice} + 1) AS slice",
    )
    is_subset = size(array_except(word_set("part"), split("whole", " "))) == 0
    # Identical strings are common and match in both directions, so keep only one direction.
    is_match = when(expr("part = whole"), col("is_name")).otherwise(is_subset)
    pairs = attach(supersets, subsets, [*WORD, "is_name", "slice"], "inner").filter(
        is_match
    )
    return pairs.selectExpr(
        "entity_type",
        "if(is_name, whole, part) AS name",
        "if(is_name, part, whole) AS synonym",
    )


def prefix_matches(
    names: DataFrame,
    synonyms: DataFrame,
    whole_words: bool = False,
    screen: bool = False,
) -> DataFrame:
    """Return `name, synonym` pairs where the name is a prefix of the synonym ending mid-word.

    Prefixes are equi-joined to names, which avoids pairwise comparisons and scales with the
    lexicon's length. Each prefix is shuffled as two hashes, and the text is joined back and
    verified only for hits. Prefixes ending at a word boundary are covered by `word_matches`, so
    they are excluded unless `whole_words` is set. With `screen`, a Bloom filter prunes prefixes
    before the shuffle.
    """
    keyed_synonyms = synonyms.withColumn("synonym_key", xxhash64(*SYNONYM))
    split_points = keyed_synonyms.selectExpr(
        "*", "explode(sequence(1, length(synonym) - 1)) AS cut"
    )
    boundary_chars = substr("synonym", "cut", lit(1 if whole_words else 2))
    prefixes = split_points.filter(~boundary_chars.contains(" ")).selectExpr(
        "xxhash64(left(synonym, cut), entity_type) AS start_key", "synonym_key"
    )
    keyed_names = names.withColumn("start_key", xxhash64(*BY_NAME))
    prefixes = (
        apply_bloom_filter(prefixes, keyed_names, ["start_key"]) if screen else prefixes
    )
    hits = attach(prefixes, keyed_names, ["start_key"], "inner")
    pairs = attach(hits, keyed_synonyms, ["synonym_key", "entity_type"], "inner")
    return pairs.filter("startswith(synonym, name)").select(*NAME_KEY, "synonym")


def match_synonyms(
    names: DataFrame, lexicon: DataFrame, prefix: bool = False
) -> DataFrame:
    """Return all matching `name, synonym` pairs. May include duplicates."""
    synonyms = clean_lexicon(lexicon).select(*SYNONYM).distinct()
    matches = word_matches(names, synonyms)
    return matches.union(prefix_matches(names, synonyms)) if prefix else matches


def find_unmatched_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the names that have no match, even with prefix search."""
    matched = match_synonyms(names, lexicon, prefix=True).select(*NAME_KEY).distinct()
    return names.join(matched, NAME_KEY, "left_anti")


def match_concepts(
    names: DataFrame, lexicon: DataFrame, k: int, prefix: bool = False
) -> DataFrame:
    """Return the concepts that could rank in each name's top `k`, with synonym similarity scores.

    `score` is the Jaccard similarity of the word sets, `distance` is the edit distance, and
    `by_words` indicates whether the pair also matches without prefix search.
    """
    return score_matches(
        match_synonyms(names, lexicon, prefix), clean_lexicon(lexicon), k
    )


def score_matches(pairs: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Join `name, synonym` pairs to `clean_lexicon` entries and score as in `match_concepts`."""
    # Concepts that share a synonym tie on everything but their CURIE, so only the first k of them
    # can rank in the top k for any name.
    concepts = entries.select(*SYNONYM, "curie", "label")
    if k > 1:
        concepts = concepts.groupBy(*SYNONYM, "curie").agg(
            F.min("label").alias("label")
        )
    top_concepts = top_k_per_key(concepts, SYNONYM, ["curie", "label"], k).drop("rank")

    n_shared = size(array_intersect(word_set("name"), word_set("synonym")))
    set_sizes = size(word_set("name")), size(word_set("synonym"))
    return attach(pairs, top_concepts, SYNONYM, "inner").withColumns(
        {
            "score": n_shared / (set_sizes[0] + set_sizes[1] - n_shared),
            "distance": edit_distance("name", "synonym"),
            "by_words": n_shared == least(*set_sizes),
        }
    )


def rank_concepts(matches: DataFrame, k: int, prefix: bool = False) -> DataFrame:
    """Return the top `k` distinct concepts per name as `rank, curie, label, score, match_kind`.

    Exact matches rank first, followed by prefix matches if `prefix` is set. Ties are broken by
    higher score, lower edit distance, then CURIE and label.
    """
    name, synonym = col("name"), col("synonym")
    kind = when(name == synonym, "equal").when(
        lit(prefix) & synonym.startswith(name), "prefix"
    )
    df = matches if prefix else matches.filter("by_words")
    df = df.withColumn("match_kind", kind.otherwise("words")).drop(
        "synonym", "by_words"
    )
    order_by = ["match_kind", -col("score"), "distance", "curie", "label"]
    if k > 1:
        df = first_row(df, [*BY_NAME, "curie"], order_by)
    ranked = top_k_per_key(df, BY_NAME, order_by, k)
    return ranked.select(*NAME_KEY, "rank", "curie", "label", "score", "match_kind")


def lookup_candidates(
    names: DataFrame, lexicon: DataFrame, k: int = MAX_CANDIDATES, prefix: bool = False
) -> DataFrame:
    """Return up to `k` ranked candidates for each name. Unmatched names are omitted."""
    return rank_concepts(match_concepts(names, lexicon, k, prefix), k, prefix)


def format_candidates(candidates: DataFrame) -> DataFrame:
    """Format each name's candidates as a numbered `menu` for the prompt, plus audit columns."""

    def format_option(option: Column) -> Column:
        return render_template(
            "{rank}: {curie} ({label})", **{field: option[field] for field in fields}
        )

    fields = ("rank", "curie", "label")
    options = sort_array(collect_list(struct(*fields)))
    grouped = candidates.groupBy(*NAME_KEY).agg(options.alias("options"))
    return grouped.select(
        *NAME_KEY,
        size("options").cast("long").alias("n_candidates"),
        array_join(transform("options", format_option), ";\n").alias("menu"),
        array_join("options.curie", "|").alias("option_ids"),
        array_join("options.label", "|").alias("option_labels"),
        col("options.curie").alias("curies"),
    )


def prefer_namespace(candidates: DataFrame, namespace: str = "RXCUI") -> DataFrame:
    """Select each name's best candidate whose CURIE contains `namespace`, or else its top hit."""
    flagged = candidates.select(
        *NAME_KEY,
        "curie",
        "label",
        "rank",
        col("curie").contains(namespace).alias("preferred"),
    )
    return first_row(flagged, NAME_KEY, [~col("preferred"), "rank"])
