"""DuckDB SQL equivalents of the merging jobs."""

from labelgraph.queries.shared_sql import (
    EDGES,
    DEDUPLICATED_EDGES,
    INDICATIONS,
    SOURCE_ORDER,
)

BEFORE_MID_YEAR = "linked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def _id_check_sql(entity: str) -> str:
    return f"""CASE WHEN coalesce({entity}_id, '') = '' THEN 'missing_{entity}'
            WHEN {entity}_id NOT LIKE '%:%' THEN 'failed_{entity}'
            WHEN {entity}_id NOT IN (SELECT curie FROM equivalences WHERE canonical_id IS NOT NULL)
            THEN 'unknown_{entity}' END"""


VALIDATE_LINKED_ROWS = f"""
WITH checked AS (
    SELECT row_id, source, [
        {_id_check_sql("drug")},
        {_id_check_sql("disease")},
        CASE WHEN coalesce(text, '') = '' THEN 'missing_text' END] AS checks
    FROM linked_rows
)
SELECT row_id, source, [reason FOR reason IN checks IF reason IS NOT NULL] AS reasons
FROM checked WHERE len(reasons) > 0
"""

DEDUPE_EDGES = f"""
SELECT source, relation, drug_id, disease_id, row_id, drug_name, drug_label, disease_name,
    disease_label, text, count(*) OVER pair AS n_rows
FROM {EDGES}
WINDOW pair AS (PARTITION BY source, relation, drug_id, disease_id)
QUALIFY row_id = min(row_id) OVER pair
"""

MERGE_REGULATOR_LISTS = f"""
SELECT drug_id, disease_id, drug_id || '|' || disease_id AS pair_key, row_id, drug_label,
    disease_label, disease_name, text,
    source = 'FDA' AS fda, source = 'EMA' AS ema, source = 'PMDA' AS pmda
FROM {DEDUPLICATED_EDGES} WHERE relation = 'indication'
"""

MERGE_PROVENANCE = f"""
WITH kept AS MATERIALIZED (FROM ({DEDUPE_EDGES}) WHERE relation = 'indication'),
appearances AS (
    SELECT drug_id, disease_id, field, value, min({SOURCE_ORDER}) AS place
    FROM kept UNPIVOT (value FOR field IN (drug_label, disease_label, disease_name, text))
    GROUP BY ALL
), joined AS (
    SELECT drug_id, disease_id,
        string_agg(value, '; ' ORDER BY place) FILTER (field = 'drug_label') AS drug_label,
        string_agg(value, '; ' ORDER BY place) FILTER (field = 'disease_label') AS disease_label,
        string_agg(value, '; ' ORDER BY place) FILTER (field = 'disease_name') AS disease_name,
        string_agg(value, '; ' ORDER BY place) FILTER (field = 'text') AS text
    FROM appearances GROUP BY ALL
), flags AS (
    SELECT drug_id, disease_id, bool_or(source = 'FDA') AS fda, bool_or(source = 'EMA') AS ema,
        bool_or(source = 'PMDA') AS pmda
    FROM kept GROUP BY ALL
)
SELECT drug_id, disease_id, drug_label, disease_label, disease_name, text, fda, ema, pmda
FROM flags LEFT JOIN joined USING (drug_id, disease_id)
"""

COLLECT_EVIDENCE = f"""
SELECT drug_id, disease_id,
    any_value(drug_label ORDER BY row_id) AS drug_label,
    any_value(disease_label ORDER BY row_id) AS disease_label,
    list_sort(list_distinct(list(regexp_replace(drug_name, '[{{}}'']', '', 'g')))) AS ingredients,
    list_sort(list_distinct(list(disease_name))) AS disease_names,
    count(*) AS n_rows
FROM {INDICATIONS} GROUP BY ALL
"""

OUTER_MERGE_LISTS = """
WITH counted AS (
    SELECT drug_name, drug_id, drug_label, disease_name, disease_id, disease_label,
        count(*) FILTER (source = 'FDA') AS n_fda, count(*) FILTER (source = 'EMA') AS n_ema,
        count(*) FILTER (source = 'PMDA') AS n_pmda
    FROM linked_rows WHERE relation = 'indication' GROUP BY ALL
)
SELECT *, greatest(n_fda, 1) * greatest(n_ema, 1) * greatest(n_pmda, 1) AS copies FROM counted
"""

TRAINING_PAIRS = f"""
SELECT DISTINCT drug_id AS drug_kg_node_id, disease_id AS disease_kg_node_id,
    relation = 'indication' AS indication
FROM {EDGES}
"""

UPSERT_EDGES = f"""
SELECT relation, drug_id, disease_id,
    last(drug_label ORDER BY linked_at, row_id) AS drug_label,
    last(disease_label ORDER BY linked_at, row_id) AS disease_label,
    min(linked_at) AS first_seen, max(linked_at) AS last_seen, count(*) AS n_rows,
    CASE WHEN bool_and({BEFORE_MID_YEAR}) THEN 'unchanged'
        WHEN bool_or({BEFORE_MID_YEAR}) THEN 'updated' ELSE 'inserted' END AS action
FROM {EDGES} GROUP BY ALL
"""

RELEASE_DIFF = f"""
WITH credited AS (
    SELECT relation, drug_id, disease_id,
        list_sort(list_distinct(list(if({BEFORE_MID_YEAR}, source, NULL)))) AS old_sources,
        list_sort(list_distinct(list(if({BEFORE_MID_YEAR}, NULL, source)))) AS new_sources
    FROM {EDGES} GROUP BY ALL
)
SELECT relation, drug_id, disease_id,
    CASE WHEN old_sources = [] THEN 'added' WHEN new_sources = [] THEN 'removed'
        ELSE 'sources_changed' END AS change_kind,
    old_sources, new_sources
FROM credited WHERE old_sources <> new_sources
"""

REGULATOR_GAPS = f"""
WITH pairs AS (
    SELECT drug_id, disease_id, list_sort(list(DISTINCT source)) AS listed_by,
        min(linked_at) AS first_seen
    FROM {INDICATIONS} GROUP BY ALL
)
SELECT drug_id, disease_id, source AS missing_source, listed_by, first_seen
FROM pairs JOIN (SELECT DISTINCT drug_id, source FROM {INDICATIONS}) USING (drug_id)
WHERE NOT list_contains(listed_by, source)
"""
