"""Trace pair provenance, diff list versions, and grade external claims against the final lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from labelgraph.operators.joins import attach, salted_join
from labelgraph.runtime import materialize
from labelgraph.schemas import (
    CONTRAINDICATION,
    INDICATION,
    PAIR_KEY,
    RELATION_PAIR_KEY,
    RELATIONS,
)


def trace_pairs(evidence: DataFrame, descendants: DataFrame) -> DataFrame:
    """Summarize the documents that support each pair, by source and stated disease.

    Mentions are aggregated before propagating to descendants, so duplicates do not fan out.
    """
    stated = evidence.groupBy(*RELATION_PAIR_KEY, "source").agg(
        count_distinct("document_id").alias("n_documents"),
        F.min("document_id").alias("first_document"),
        sort_array(collect_set("disease_name")).alias("disease_names"),
    )
    stated = materialize(stated, "stated")
    direct = stated.withColumns({"heir": col("disease_id"), "depth": lit(0)})
    return direct.unionByName(
        salted_join(stated, descendants, "disease_id", "drug_id")
    ).selectExpr(
        "relation",
        "drug_id",
        "heir AS disease_id",
        "disease_id AS stated_id",
        "source",
        "depth",
        "n_documents",
        "first_document",
        "disease_names",
    )


def compare_pair_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two list versions, returning every pair with its old and new `source` and `inferred`."""
    versions = (
        df.select(*RELATION_PAIR_KEY, struct("source", "inferred").alias(version))
        for version, df in (("old", old), ("new", new))
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    return DataFrame.join(*versions, RELATION_PAIR_KEY, "full").select(
        *RELATION_PAIR_KEY,
        change_kind.alias("change_kind"),
        *(
            col(version)[field].alias(f"{version}_{field}")
            for version in ("old", "new")
            for field in ("source", "inferred")
        ),
    )


def grade_edges(
    claims: DataFrame, asserted: DataFrame, descendants: DataFrame
) -> DataFrame:
    """Return each distinct claimed pair with its list status per relation and an overall `grade`.

    Claims are expanded to their ancestors, where fan-out is low, to avoid downfilling the lists.
    """

    def get_relation_status(relation: str) -> Column:
        depth = F.min(when(col("relation") == relation, col("depth")))
        return (
            when(depth == 0, "asserted").when(depth > 0, "inferred").otherwise("absent")
        )

    distinct_claims = claims.distinct()
    ancestors = descendants.withColumnRenamed("disease_id", "stated_id")
    expanded = distinct_claims.withColumns(
        {"stated_id": col("disease_id"), "depth": lit(0)}
    )
    expanded = expanded.unionByName(
        attach(distinct_claims, ancestors, {"disease_id": "heir"}, "inner")
    )
    asserted_pairs = asserted.select(RELATION_PAIR_KEY).distinct()
    statuses = (
        attach(expanded, asserted_pairs, dict(zip(["drug_id", "stated_id"], PAIR_KEY)))
        .groupBy(claims.columns)
        .agg(*(get_relation_status(relation).alias(relation) for relation in RELATIONS))
    )
    indicated = col(INDICATION) != "absent"
    contraindicated = col(CONTRAINDICATION) != "absent"
    grade = (
        when(indicated & contraindicated, "conflict")
        .when(indicated, "supported")
        .when(contraindicated, "contradicted")
    )
    return statuses.withColumn("grade", grade.otherwise("unknown"))
