"""DuckDB SQL equivalents of the report jobs."""

from labelgraph.queries.hierarchy_sql import COVERING_ROWS
from labelgraph.queries.shared_sql import (
    ANCESTRY,
    EDGES,
    DEDUPLICATED_EDGES,
    GRAPHS,
    DOWNFILL_DESCENDANTS,
    INDICATION_PAIRS,
    strip_sql,
)

EDGE_STATS = f"""
WITH lists AS (
    SELECT source || '/' || relation AS list_name, drug_id, disease_id FROM {EDGES}
    UNION ALL SELECT 'all/' || relation, drug_id, disease_id FROM {EDGES}
    UNION ALL FROM {GRAPHS}
)
SELECT list_name, count(*) AS n_rows, count(DISTINCT drug_id) AS n_drugs,
    count(DISTINCT disease_id) AS n_diseases, count(DISTINCT (drug_id, disease_id)) AS n_pairs
FROM lists GROUP BY ALL
"""

GRAPH_A = (
    f"(SELECT DISTINCT drug_id, disease_id FROM {GRAPHS} WHERE graph_name = 'graph_a')"
)
NOVEL_PAIRS = f"(FROM {INDICATION_PAIRS} EXCEPT FROM {GRAPH_A})"

NOVEL_EDGES = f"SELECT drug_id AS source, disease_id AS target FROM {NOVEL_PAIRS}"

EXPLAIN_NOVEL_EDGES = f"""
WITH novel AS MATERIALIZED {NOVEL_PAIRS}, ancestry AS MATERIALIZED {ANCESTRY},
relatives AS (
    SELECT descendant AS disease_id, ancestor AS related_id, depth, 'broader_known' AS kind
    FROM ancestry
    UNION ALL SELECT ancestor, descendant, depth, 'narrower_known' FROM ancestry
), nearest AS (
    SELECT n.*, related_id, depth, kind
    FROM novel n JOIN relatives USING (disease_id)
    JOIN {GRAPH_A} g ON g.drug_id = n.drug_id AND g.disease_id = related_id
    QUALIFY row_number() OVER (
        PARTITION BY n.drug_id, n.disease_id ORDER BY kind, depth, related_id) = 1
)
SELECT drug_id, disease_id,
    CASE WHEN kind IS NOT NULL THEN kind
        WHEN drug_id IN (SELECT drug_id FROM {GRAPH_A}) THEN 'new_disease_for_drug'
        ELSE 'new_drug' END AS kind,
    related_id, depth AS distance
FROM novel LEFT JOIN nearest USING (drug_id, disease_id)
"""


def _canonical_edges_sql(edges: str, passthrough_column: str) -> str:
    return f"""(
    SELECT DISTINCT {passthrough_column}, coalesce(a.canonical_id, drug_id) AS drug_id,
        coalesce(b.canonical_id, disease_id) AS disease_id
    FROM {edges} LEFT JOIN equivalences a ON a.curie = drug_id
    LEFT JOIN equivalences b ON b.curie = disease_id
)"""


GRADE_OUTSIDE_EDGES = f"""
WITH asserted AS MATERIALIZED {_canonical_edges_sql(EDGES, "relation")},
held AS MATERIALIZED (
    SELECT relation, drug_id, disease_id, min(how) AS how FROM (
        SELECT *, 'asserted' AS how FROM asserted
        UNION ALL
        SELECT relation, drug_id, descendant, 'inferred'
        FROM asserted JOIN {DOWNFILL_DESCENDANTS} ON ancestor = disease_id
    ) GROUP BY ALL
)
SELECT graph_name, drug_id, disease_id, coalesce(i.how, 'absent') AS indication,
    coalesce(c.how, 'absent') AS contraindication,
    CASE WHEN i.how IS NULL THEN if(c.how IS NULL, 'unknown', 'contradicted')
        ELSE if(c.how IS NULL, 'supported', 'conflict') END AS grade
FROM {_canonical_edges_sql(GRAPHS, "graph_name")}
LEFT JOIN (FROM held WHERE relation = 'indication') i USING (drug_id, disease_id)
LEFT JOIN (FROM held WHERE relation = 'contraindication') c USING (drug_id, disease_id)
"""

UNCOVERED_DISEASES = f"""
SELECT curie AS disease_id, min(curie_label) AS label FROM curated_lists
WHERE list_name = 'disease' AND curie IS NOT NULL
    AND curie NOT IN (SELECT disease_id FROM {COVERING_ROWS} WHERE relation = 'indication')
GROUP BY curie
"""

COMPARE_DRUG_LIST = f"""
WITH ours AS (SELECT DISTINCT drug_label FROM {DEDUPLICATED_EDGES} WHERE relation = 'indication'),
listed AS (SELECT DISTINCT curie_label FROM curated_lists WHERE list_name = 'drug')
SELECT coalesce(drug_label, curie_label) AS label,
    CASE WHEN drug_label IS NULL THEN 'list_only' WHEN curie_label IS NULL THEN 'indications_only'
        ELSE 'both' END AS side
FROM ours FULL JOIN listed ON drug_label = curie_label WHERE label IS NOT NULL
"""

LIST_MEMBERS = f"""(
    WITH lists AS (SELECT 'ours' AS list_name, * FROM {INDICATION_PAIRS} UNION FROM {GRAPHS})
    SELECT list_name, 'drug' AS level, [drug_id] AS member FROM lists
    UNION SELECT list_name, 'disease', [disease_id] FROM lists
    UNION SELECT list_name, 'pair', [drug_id, disease_id] FROM lists
)"""

OVERLAP_REGIONS = f"""
WITH members AS (
    SELECT level, member, bool_or(list_name = 'ours') AS in_ours,
        bool_or(list_name = 'graph_a') AS in_a, bool_or(list_name = 'graph_b') AS in_b
    FROM {LIST_MEMBERS} GROUP BY ALL
), regions AS (
    FROM unnest(['drug', 'disease', 'pair']) AS levels(level),
        unnest([false, true]) AS ours(in_ours),
        unnest([false, true]) AS a(in_a), unnest([false, true]) AS b(in_b)
    WHERE in_ours OR in_a OR in_b
)
SELECT level, in_ours, in_a, in_b, count(member) AS n
FROM regions LEFT JOIN members USING (level, in_ours, in_a, in_b) GROUP BY ALL
"""

EXACT_GRAPH_OVERLAP = f"""
WITH sets AS (
    SELECT level, list_name, list(member::VARCHAR) AS ids FROM {LIST_MEMBERS} GROUP BY ALL
)
SELECT level, l.list_name AS left_list, r.list_name AS right_list,
    len(list_intersect(l.ids, r.ids)) / len(list_distinct(l.ids || r.ids)) AS jaccard
FROM sets l JOIN sets r USING (level) WHERE l.list_name < r.list_name
"""

EXACT_MONTHLY_GROWTH = f"""
WITH dated AS (
    SELECT *, strftime(linked_at AT TIME ZONE 'UTC', '%Y-%m') AS linked_month FROM {EDGES}
)
SELECT relation, linked_month, count(*) AS n_rows, count(DISTINCT drug_id) AS n_drugs,
    count(DISTINCT disease_id) AS n_diseases, count(DISTINCT (drug_id, disease_id)) AS n_pairs,
    (SELECT count(DISTINCT (drug_id, disease_id)) FROM dated earlier
        WHERE earlier.relation = d.relation AND earlier.linked_month <= d.linked_month
    ) AS n_pairs_to_date
FROM dated d GROUP BY relation, linked_month
"""

FREQUENT_DISEASE_NAMES = """
SELECT disease_name, count(*) AS n_rows FROM linked_rows WHERE disease_name IS NOT NULL
GROUP BY disease_name HAVING n_rows * 10000 >= (SELECT count(disease_name) FROM linked_rows)
"""

SLICE_PASSAGES = """
SELECT passage_id, row_number() OVER (ORDER BY passage_id) - 1 AS row_index, source, relation,
    drug_name, text
FROM passages QUALIFY row_index >= 100 AND row_index < 5100
"""

UNSTABLE_ANSWERS = f"""
SELECT task, request, count(DISTINCT reply_id) AS n_replies,
    count(DISTINCT lower({strip_sql("response")})) AS n_variants,
    arg_min(response, reply_id) AS first_response, arg_max(response, reply_id) AS last_response
FROM replies WHERE status = 'ok' AND response IS NOT NULL
GROUP BY task, request HAVING n_variants > 1
"""
