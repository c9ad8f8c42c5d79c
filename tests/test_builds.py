"""End-to-end tests comparing builds from raw files with reference SQL over the parsed files."""

from collections import defaultdict

import pytest

from labelgraph.plans.release import read_asset
from labelgraph.queries import builds, files
from labelgraph.queries.extraction_sql import EXTRACT_MENTIONS, TAG_DRUGS
from labelgraph.queries.hierarchy_sql import DOWNFILL_EDGES
from labelgraph.queries.linking_sql import LINK_ENTITIES
from labelgraph.queries.shared_sql import (
    ANSWERS,
    DOWNFILL_DESCENDANTS,
    SOURCE_ORDER,
    clean_name_sql,
    verdict,
)
from labelgraph.schemas import RELATIONS
from labelgraph.sources.folders import Outputs
from tests.support import (
    assert_rows_equal,
    column,
    computed_ahead,
    collect_as_dicts,
    run_sql,
)

LINKED_MENTIONS_SQL = f"""
WITH finals AS MATERIALIZED (FROM ({LINK_ENTITIES}) WHERE status = 'ok'),
overrides AS (
    FROM drug_overrides QUALIFY override_id = max(override_id) OVER (PARTITION BY source, drug_name)
), linked AS (
    SELECT m.*, b.final_id AS disease_id, b.final_label AS disease_label,
        if(override_id IS NULL, a.final_id, curie) AS drug_id,
        if(override_id IS NULL, a.final_label, curie_label) AS drug_label
    FROM ({EXTRACT_MENTIONS}) m
    JOIN finals a ON a.entity_type = 'drug' AND a.name = {clean_name_sql("m.drug_name")}
    JOIN finals b ON b.entity_type = 'disease' AND b.name = disease_name
    LEFT JOIN overrides USING (source, drug_name)
)
SELECT l.*, passage_id AS row_id, text, response AS context, is_allergen, is_diagnostic_agent
FROM linked l JOIN passages USING (passage_id)
LEFT JOIN {ANSWERS} ON task = 'context' AND request = sha256(text)
LEFT JOIN ({TAG_DRUGS}) ON name = {clean_name_sql("l.drug_name")}
WHERE drug_id IS NOT NULL
ORDER BY passage_id, pos
"""

RELEASED_ROWS_SQL = f"""
SELECT drug_id, disease_id, source, drug_label, disease_label, disease_name, text, c.response,
    {verdict("s.response")} AS sufficient, a.canonical_id AS a_id, a.canonical_label AS a_label,
    b.canonical_id AS b_id, b.canonical_label AS b_label
FROM linked_rows
LEFT JOIN {ANSWERS} c ON c.task = 'context' AND c.request = sha256(text)
LEFT JOIN {ANSWERS} s ON s.task = 'sufficient' AND s.request = disease_name || '|' || disease_label
LEFT JOIN equivalences a ON a.curie = drug_id AND a.canonical_id IS NOT NULL
LEFT JOIN equivalences b ON b.curie = disease_id AND b.canonical_id IS NOT NULL
WHERE relation = 'indication'
QUALIFY row_number() OVER (PARTITION BY drug_id, disease_id ORDER BY {SOURCE_ORDER}) = 1
"""

BUILDS = [
    "release_from_sources",
    "fda_indications",
    "ema_indications",
    "pmda_indications",
    "fda_contraindications",
    "full_build",
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def built(spark, data):
    """Yield a function that returns a build's result and outputs by build name."""

    def run_build(name):
        outputs = Outputs(spark)
        return getattr(builds, name)(spark, data, outputs.folder), outputs

    with computed_ahead([(name,) for name in BUILDS], run_build) as futures:
        yield lambda name: futures[name,].result()


@pytest.fixture(scope="module")
def mentions(spark, data):
    passages = [
        {**label, "source": "FDA", "relation": relation, "text": label[f"{relation}s"]}
        for label in collect_as_dicts(
            files.mine_labels(spark, data).orderBy("archive_id")
        )
        for relation in RELATIONS
    ]
    approvals = collect_as_dicts(
        files.standardize_approvals(spark, data).orderBy("file_id", "row_no")
    )
    passages += [{**record, "relation": "indication"} for record in approvals]
    passages_with_ids = [
        {**passage, "passage_id": i} for i, passage in enumerate(passages)
    ]
    rows = run_sql(data, LINKED_MENTIONS_SQL, passages=passages_with_ids).to_pylist()
    return [{**passages[row["passage_id"]], **row} for row in rows]


def group_by_listed_pair(mentions):
    groups = defaultdict(list)
    for row in mentions:
        groups[
            row["relation"], row["drug_id"], row["disease_id"], row["source"]
        ].append(row)
    return groups


@pytest.fixture(scope="module")
def first_mentions(mentions):
    return [group[0] for group in group_by_listed_pair(mentions).values()]


@pytest.fixture(scope="module")
def downfilled(data, first_mentions):
    asserted_by_key = {
        (row["row_id"], row["disease_id"]): row for row in first_mentions
    }
    rows = run_sql(data, DOWNFILL_EDGES, linked_rows=first_mentions).to_pylist()
    return [
        {**asserted_by_key.get((row["row_id"], row["disease_id"]), {}), **row}
        for row in rows
    ]


def assert_rows_match_dicts(df, expected_rows):
    assert expected_rows
    assert_rows_equal(
        df, [[row.get(name) for name in df.columns] for row in expected_rows]
    )


@pytest.mark.parametrize("source", ["FDA", "EMA", "PMDA"])
def test_regulator_indications_keep_first_mention_per_pair(
    built, first_mentions, source
):
    result_df, _ = built(f"{source.lower()}_indications")
    assert_rows_match_dicts(
        result_df,
        [
            row
            for row in first_mentions
            if (row["source"], row["relation"]) == (source, "indication")
        ],
    )


def test_contraindications_are_tagged_and_saved_before_and_after_downfill(
    built, downfilled
):
    result_df, outputs = built("fda_contraindications")
    assert_rows_match_dicts(
        result_df, [row for row in downfilled if row["relation"] == "contraindication"]
    )
    assert (
        outputs.read("fda_contraindications").count()
        == result_df.filter("NOT inferred").count()
    )


def test_full_build_merges_downfills_and_uses_asserted_pairs_for_training(
    built, downfilled
):
    result_df, outputs = built("full_build")
    assert_rows_match_dicts(result_df, downfilled)
    asserted_df = result_df.filter("NOT inferred").selectExpr(
        "drug_id", "disease_id", "relation = 'indication'"
    )
    assert_rows_equal(outputs.read("training_pairs"), asserted_df)


def test_full_build_row_counts_reconcile(built, first_mentions):
    _, outputs = built("full_build")
    step_counts = {
        row["step"]: row["n_rows"] for row in collect_as_dicts(outputs.read("steps"))
    }
    outcome_counts = collect_as_dicts(outputs.read("row_counts"))

    def count_rows(step, outcome=None):
        return sum(
            row["n_rows"]
            for row in outcome_counts
            if row["step"] == step and outcome in (None, row["outcome"])
        )

    assert (
        count_rows("files") + count_rows("records")
        == step_counts["labels"] + step_counts["approvals"]
    )
    assert (
        count_rows("files") - count_rows("files", "kept")
        == step_counts["rejected_labels"] + step_counts["rejected_approvals"]
    )
    assert (count_rows("passages"), count_rows("mentions")) == (
        step_counts["passages"],
        step_counts["mentions"],
    )
    assert count_rows("mentions", "kept") == count_rows("pairs")
    assert count_rows("pairs", "kept") == len(first_mentions)


def test_release_from_sources_checks_sufficiency_and_renormalizes_indications(
    spark, data, built, first_mentions, downfilled
):
    result_df, outputs = built("release_from_sources")
    assert_rows_equal(
        result_df, run_sql(data, RELEASED_ROWS_SQL, linked_rows=first_mentions)
    )
    manifest = collect_as_dicts(read_asset(spark, outputs.path("release"), "manifest"))
    row_counts = {row["asset"]: row["n_rows"] for row in manifest}
    assert len(row_counts) == 6 and sum(
        row_counts[name] for name in builds.DOWNFILLED
    ) == len(downfilled)


def test_pair_lineage_requires_only_saved_build_outputs(spark, data, built, mentions):
    descendants, expected = defaultdict(list), []
    for row in run_sql(data, f"FROM {DOWNFILL_DESCENDANTS}").to_pylist():
        descendants[row["ancestor"]].append((row["descendant"], row["depth"]))
    for (relation, drug_id, asserted_disease_id, source), rows in group_by_listed_pair(
        mentions
    ).items():
        document_ids = {row.get("archive_id", row.get("file_id")) for row in rows}
        summary = (
            len(document_ids),
            min(document_ids),
            sorted({row["disease_name"] for row in rows}),
        )
        for disease_id, depth in [
            (asserted_disease_id, 0),
            *descendants[asserted_disease_id],
        ]:
            expected.append(
                (
                    relation,
                    drug_id,
                    disease_id,
                    asserted_disease_id,
                    source,
                    depth,
                    *summary,
                )
            )
    assert_rows_equal(
        builds.trace_pairs(spark, "no tables", built("full_build")[1].folder), expected
    )


def test_full_build_rerun_reuses_every_step(spark, data, built):
    result_df, outputs = built("full_build")
    assert_rows_equal(builds.full_build(spark, data, outputs.folder), result_df)
    assert set(column(outputs.read("steps"), "action")) == {"reused"}


def test_full_build_returns_no_rows_for_empty_input(spark, empty_dir):
    assert builds.full_build(spark, empty_dir).isEmpty()
