"""Deduplicate and merge the regulators' lists of drug-disease edges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    regexp_replace,
    size,
    sort_array,
    when,
)

from labelgraph.functions import ColumnOrName
from labelgraph.functions.identifiers import (
    is_linked,
    regulator_bit,
    regulator_flags,
    regulator_rank,
    decode_regulator_bits,
)
from labelgraph.operators.cleaning import conform_columns, with_pair_key
from labelgraph.operators.joins import attach, union_tables, union_with_flag
from labelgraph.operators.ordering import first_row
from labelgraph.schemas import (
    INDICATION,
    PAIR_KEY,
    RELATION_PAIR_KEY,
    RELATIONS,
    STRING,
    require_columns,
    struct,
)

EVIDENCE_COLUMNS = ("drug_label", "disease_label", "disease_name", "text")
REGULATOR_LIST_SCHEMA = struct(**dict.fromkeys([*PAIR_KEY, *EVIDENCE_COLUMNS], STRING))

GROUND_TRUTH_COLUMNS = (
    "active_ingredients",
    "drug_id",
    "drug_label",
    "disease_name",
    "disease_id",
    "disease_label",
)

# Maps the headers used in spreadsheet versions of the lists to canonical column names.
SPREADSHEET_HEADERS = {
    "active ingredients": "active_ingredients",
    "active ingredients in therapy": "active_ingredients",
    "drug ID": "drug_id",
    "drug label": "drug_label",
    "drug ID Label": "drug_label",
    "disease name": "disease_name",
    "disease treated": "disease_name",
    "disease list": "disease_name",
    "list of diseases": "disease_name",
    "disease ID": "disease_id",
    "disease IDs": "disease_id",
    "disease curie": "disease_id",
    "disease label": "disease_label",
    "disease ID labels": "disease_label",
    "original source text": "source_text",
}


def filter_linked_edges(df: DataFrame, relation: str | None = None) -> DataFrame:
    """Keep rows whose drug and disease were both linked, optionally filtered to one `relation`."""
    linked = df.filter(is_linked())
    return linked if relation is None else linked.filter(col("relation") == relation)


def precedence_order(*order_by: ColumnOrName) -> list[ColumnOrName]:
    """Return the precedence sort keys: regulator rank, then `order_by` (default `row_id`)."""
    return [regulator_rank(), *(order_by or ["row_id"])]


def dedupe_edges(
    edges: DataFrame,
    keys: Sequence[str] = ("source", *RELATION_PAIR_KEY),
    order_by: Sequence[ColumnOrName] = ("row_id",),
) -> DataFrame:
    """Keep the first row per key and add `n_rows`, the key's row count before deduplication."""
    return first_row(edges.drop("n_rows"), keys, order_by, n_rows=F.count("*"))


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the regulators' lists, validating required columns and setting `source`."""
    return union_tables(
        require_columns(df, REGULATOR_LIST_SCHEMA, f"{source} list").withColumn(
            "source", lit(source)
        )
        for source, df in dfs_by_source.items()
    )


def merge_lists(edges: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Keep the highest-precedence row per pair. Only that row's regulator flag is set."""
    require_columns(edges, REGULATOR_LIST_SCHEMA, "regulator lists")
    return with_pair_key(
        first_row(edges, PAIR_KEY, precedence_order(*order_by))
    ).withColumns(regulator_flags())


def merge_provenance(
    edges: DataFrame,
    columns: Sequence[str] = EVIDENCE_COLUMNS,
    order_by: str = "row_id",
) -> DataFrame:
    """Merge each regulator's first row into one row per pair, joining distinct values with `; `."""
    flags = regulator_flags()

    def first_for_source(is_source: Column) -> Column:
        return min_by(
            when(is_source, F.struct(*columns)), when(is_source, col(order_by))
        )

    def concat_distinct(column: str) -> Column:
        values = array_distinct(
            array_compact(array(*(f"{flag}.{column}" for flag in flags)))
        )
        return when(size(values) > 0, array_join(values, "; ")).alias(column)

    first_rows = edges.groupBy(*PAIR_KEY).agg(
        *(first_for_source(flags[flag]).alias(flag) for flag in flags)
    )
    presence_flags = (col(flag).isNotNull().alias(flag) for flag in flags)
    return first_rows.select(*PAIR_KEY, *map(concat_distinct, columns), *presence_flags)


def collect_evidence(edges: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Collect the first non-null labels and the distinct drug and disease names for each pair."""

    def first_non_null(column: str) -> Column:
        return min_by(column, when(col(column).isNotNull(), col(order_by))).alias(
            column
        )

    drug_name = regexp_replace("drug_name", "[{}']", "")
    return edges.groupBy(*PAIR_KEY).agg(
        first_non_null("drug_label"),
        first_non_null("disease_label"),
        sort_array(collect_set(drug_name)).alias("ingredients"),
        sort_array(collect_set("disease_name")).alias("disease_names"),
        F.count("*").alias("n_rows"),
    )


def merge_multiplicities(
    df: DataFrame, list_column: str, list_names: Sequence[str]
) -> DataFrame:
    """Compute the full outer join of the named lists on all columns, one row per distinct result.

    Matching is null-safe. Rows that occur m and n times would join to m * n identical rows. That
    product is returned as `copies`, alongside each list's count, to avoid a join explosion.
    """
    counts = {
        f"n_{name.lower()}": count_if(col(list_column) == name) for name in list_names
    }
    copies = prod(greatest(count, lit(1)) for count in counts.values())
    filtered_df = df.filter(col(list_column).isin(*list_names))
    return filtered_df.groupBy(*df.drop(list_column).columns).agg(
        *(count.alias(name) for name, count in counts.items()), copies.alias("copies")
    )


def natural_outer_merge(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `merge_multiplicities` to separate named DataFrames on their common columns."""
    first_df, *other_dfs = dfs_by_name.values()
    common_cols = [
        column
        for column in first_df.columns
        if all(column in df.columns for df in other_dfs)
    ]
    tagged = union_tables(
        df.select(*common_cols, lit(name).alias("_list"))
        for name, df in dfs_by_name.items()
    )
    return merge_multiplicities(tagged, "_list", list(dfs_by_name))


def build_labelled_pairs(edges: DataFrame) -> DataFrame:
    """Build the training table, one row per pair and relation. A pair can have both labels."""
    return (
        edges.filter(col("relation").isin(*RELATIONS))
        .select(*PAIR_KEY, col("relation") == INDICATION)
        .toDF("drug_kg_node_id", "disease_kg_node_id", "indication")
        .distinct()
    )


def ground_truth(indications: DataFrame, contraindications: DataFrame) -> DataFrame:
    """Union both relations into one wide table with relation flags, keeping duplicates.

    Inputs may use canonical column names, or spreadsheet headers and saved row indexes.
    """
    renames = {
        **SPREADSHEET_HEADERS,
        "drug_name": "active_ingredients",
        "text": "source_text",
    }
    indication_df = conform_columns(indications, renames, GROUND_TRUTH_COLUMNS)
    contraindication_df = conform_columns(
        contraindications, renames, [*GROUND_TRUTH_COLUMNS, "source_text"]
    )
    combined_df = union_with_flag(
        "indication", true=indication_df, false=contraindication_df
    )
    return with_pair_key(combined_df).selectExpr(
        *GROUND_TRUTH_COLUMNS,
        "pair_key",
        "indication",
        "NOT indication AS contraindication",
        "source_text",
    )


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the pairs that were added, removed or changed regulators between two releases."""
    source_bits = [
        df.select(*RELATION_PAIR_KEY, regulator_bit().alias("bit"))
        for df in (new_df, old_df)
    ]
    pairs = (
        union_with_flag("is_new", *source_bits)
        .groupBy(*RELATION_PAIR_KEY)
        .agg(
            expr("bit_or(if(is_new, 0, bit)) AS old"),
            expr("bit_or(if(is_new, bit, 0)) AS new"),
        )
    )
    change_kind = when(col("old") == 0, "added").when(col("new") == 0, "removed")
    return pairs.filter("old != new").select(
        *RELATION_PAIR_KEY,
        change_kind.otherwise("sources_changed").alias("change_kind"),
        decode_regulator_bits("old").alias("old_sources"),
        decode_regulator_bits("new").alias("new_sources"),
    )


def find_regulator_gaps(edges: DataFrame) -> DataFrame:
    """Find pairs listed by one regulator but missing from another that lists the same drug."""
    pairs = edges.groupBy(*PAIR_KEY).agg(
        bit_or(regulator_bit()).alias("listing"), F.min("linked_at").alias("first_seen")
    )
    drugs = edges.groupBy("drug_id").agg(bit_or(regulator_bit()).alias("knowing"))
    gaps = attach(pairs, drugs, ["drug_id"], "inner").filter("knowing != listing")
    return gaps.select(
        *PAIR_KEY,
        explode(decode_regulator_bits(col("knowing") - col("listing"))).alias(
            "missing_source"
        ),
        decode_regulator_bits("listing").alias("listed_by"),
        "first_seen",
    )
