"""DuckDB reference queries for the ontology jobs."""

from labelgraph.queries.shared_sql import (
    ANCESTRY,
    SUBCLASS_EDGES_WITH_COUNTS,
    EDGES,
    DEDUPLICATED_EDGES,
    DOWNFILL_DESCENDANTS,
    INDICATION_PAIRS,
    INDICATIONS,
    SUBCLASS_EDGES,
    SOURCE_ORDER,
    TERMS,
    transitive_closure_sql,
)

CURATED_DISEASES = """(
    SELECT curie FROM curated_lists WHERE list_name = 'disease' AND curie IS NOT NULL
)"""

SUBCLASS_GRAPH = f"""
SELECT parent, child, p.name AS parent_name, c.name AS child_name, n_children
FROM {SUBCLASS_EDGES_WITH_COUNTS} LEFT JOIN {TERMS} p ON p.id = parent LEFT JOIN {TERMS} c ON c.id = child
"""

DISEASE_CLOSURE = f"SELECT * FROM {ANCESTRY}"

ONTOLOGY_AUDIT = f"""
WITH links AS MATERIALIZED {SUBCLASS_EDGES}, reached AS MATERIALIZED {transitive_closure_sql(SUBCLASS_EDGES)},
ids AS (SELECT id FROM {TERMS} UNION SELECT parent FROM links UNION SELECT child FROM links)
SELECT id, id IN (SELECT id FROM {TERMS}) AS declared,
    (SELECT count(*) FROM links WHERE child = id) AS n_parents,
    (SELECT count(*) FROM links WHERE parent = id) AS n_children,
    (SELECT count(*) FROM links WHERE parent = id) >= 100 AS blocks_downfill,
    if(id = 'MONDO:0000001', 0,
        (SELECT depth FROM reached WHERE ancestor = 'MONDO:0000001' AND descendant = id)
    ) AS root_depth,
    id IN (SELECT ancestor FROM reached WHERE ancestor = descendant) AS on_cycle
FROM ids
"""

DRUGS_FOR_DISEASE = f"""
WITH families AS (
    FROM {ANCESTRY} WHERE ancestor IN {CURATED_DISEASES}
    UNION SELECT curie, curie, 0 FROM {CURATED_DISEASES}
)
SELECT ancestor AS disease_id, drug_id, count(*) AS n_diseases, min(depth) AS depth
FROM families JOIN {INDICATION_PAIRS} p ON p.disease_id = descendant GROUP BY ancestor, drug_id
"""

BRANCH_TREATMENTS = f"SELECT * EXCLUDE (depth) FROM ({DRUGS_FOR_DISEASE})"

CONDENSE_ONTOLOGY = f"""
WITH links AS MATERIALIZED {SUBCLASS_EDGES}, reached AS MATERIALIZED {ANCESTRY},
fellows AS (
    (SELECT ancestor AS id, descendant AS fellow FROM reached
        INTERSECT SELECT descendant, ancestor FROM reached)
    UNION SELECT parent, parent FROM links UNION SELECT child, child FROM links
),
terms AS (SELECT id, min(fellow) AS group_id, count(*) AS n_terms FROM fellows GROUP BY id),
entering AS (
    SELECT c.group_id, count_if(p.group_id = c.group_id) AS n_inner,
        list_sort(list(DISTINCT p.group_id) FILTER (p.group_id <> c.group_id)) AS parents
    FROM links JOIN terms p ON p.id = parent JOIN terms c ON c.id = child GROUP BY c.group_id
)
SELECT id, group_id, n_terms, coalesce(n_inner, 0)::BIGINT AS n_inner_links,
    coalesce(parents, []) AS parent_groups
FROM terms LEFT JOIN entering USING (group_id)
"""

MOST_SPECIFIC_PAIRS = f"""
WITH reached AS MATERIALIZED {ANCESTRY},
one_way AS (
    SELECT ancestor, descendant FROM reached EXCEPT SELECT descendant, ancestor FROM reached
),
pairs AS MATERIALIZED (SELECT DISTINCT relation, drug_id, disease_id FROM {EDGES}),
related AS MATERIALIZED (
    SELECT n.relation, n.drug_id, ancestor, descendant
    FROM pairs n JOIN one_way ON descendant = n.disease_id
    JOIN pairs b ON (b.relation, b.drug_id, b.disease_id) = (n.relation, n.drug_id, ancestor)
)
SELECT relation, drug_id, disease_id, sum(broader)::BIGINT AS n_broader,
    sum(narrower)::BIGINT AS n_narrower, n_narrower = 0 AS most_specific
FROM (
    SELECT *, 0 AS broader, 0 AS narrower FROM pairs
    UNION ALL SELECT relation, drug_id, descendant, 1, 0 FROM related
    UNION ALL SELECT relation, drug_id, ancestor, 0, 1 FROM related
)
GROUP BY relation, drug_id, disease_id
"""

COVERAGE_BY_BRANCH = f"""
WITH branches AS (FROM {ANCESTRY} UNION SELECT parent, parent, 0 FROM {SUBCLASS_EDGES})
SELECT ancestor AS disease_id, count(DISTINCT descendant) AS n_diseases,
    count(DISTINCT p.disease_id) AS n_treated, count(DISTINCT drug_id) AS n_drugs,
    n_treated / n_diseases AS treated_share
FROM branches LEFT JOIN {INDICATION_PAIRS} p ON p.disease_id = descendant GROUP BY ancestor
"""

DOWNFILL_EDGES = f"""
WITH asserted AS MATERIALIZED {DEDUPLICATED_EDGES},
reached AS (
    SELECT relation, drug_id, descendant AS disease_id,
        first(drug_label ORDER BY {SOURCE_ORDER}, row_id) AS drug_label
    FROM asserted JOIN {DOWNFILL_DESCENDANTS} ON ancestor = asserted.disease_id
    GROUP BY relation, drug_id, descendant
)
SELECT relation, drug_id, disease_id, drug_label, disease_label, false AS inferred, row_id
FROM asserted
UNION ALL
SELECT relation, drug_id, disease_id, drug_label, name, true, NULL
FROM reached ANTI JOIN asserted USING (relation, drug_id, disease_id)
LEFT JOIN {TERMS} ON id = disease_id
"""

DOWNFILL_IMPACT = f"""
SELECT relation, disease_id, count(DISTINCT drug_id) AS n_drugs,
    count(DISTINCT descendant) AS n_heirs, count(*) AS n_copies
FROM {DEDUPLICATED_EDGES} JOIN {DOWNFILL_DESCENDANTS} ON ancestor = disease_id GROUP BY ALL
"""

DOWNFILL_PATHS = f"""
WITH RECURSIVE paths(drug_id, ids, names) AS (
    SELECT drug_id, [disease_id], []::VARCHAR[] FROM {INDICATION_PAIRS}
    UNION ALL
    SELECT drug_id, list_append(ids, child), list_append(names, coalesce(name, parent))
    FROM paths JOIN {SUBCLASS_EDGES_WITH_COUNTS} ON parent = ids[-1] LEFT JOIN {TERMS} ON id = parent
    WHERE n_children < 3 AND NOT list_contains(ids, child)
)
SELECT drug_id, array_to_string(ids, '>') AS id_path, ids[-1] AS disease_id, name AS disease_label,
    array_to_string(names, '-->') AS inheritance
FROM paths LEFT JOIN {TERMS} ON id = ids[-1] WHERE len(ids) > 1
"""

DOWNFILL_SEED_GATED = f"""
WITH RECURSIVE paths(drug_id, ids) AS (
    SELECT drug_id, [disease_id] FROM {INDICATION_PAIRS}
    UNION ALL
    SELECT drug_id, list_append(ids, child) FROM paths JOIN {SUBCLASS_EDGES_WITH_COUNTS} ON parent = ids[-1]
    WHERE (len(ids) > 1 OR n_children < 4) AND NOT list_contains(ids, child)
)
SELECT drug_id, array_to_string(ids, '>') AS id_path, ids[-1] AS disease_id,
    len(ids) > 1 AS inferred, ids[-1] IN {CURATED_DISEASES} AS in_disease_list
FROM paths
"""

GROUND_TRUTH_TABLE = f"""
WITH drugs AS (FROM {INDICATIONS} QUALIFY row_id = min(row_id) OVER (PARTITION BY drug_id)),
stacked AS (
    SELECT drug_name, drug_id, drug_label, disease_name, disease_id, disease_label, relation, text
    FROM {EDGES}
    UNION ALL
    SELECT drug_name, drug_id, drug_label, inheritance, p.disease_id, p.disease_label,
        relation, NULL
    FROM ({DOWNFILL_PATHS}) p JOIN drugs USING (drug_id)
)
SELECT drug_name AS active_ingredients, drug_id, drug_label, disease_name, disease_id,
    disease_label, drug_id || '|' || disease_id AS pair_key, relation = 'indication' AS indication,
    relation = 'contraindication' AS contraindication,
    if(contraindication, text, NULL) AS source_text
FROM stacked
"""

COVERING_ROWS = f"""(
    SELECT relation, drug_id, disease_id AS via, disease_id, linked_at FROM {EDGES}
    UNION ALL
    SELECT relation, drug_id, disease_id, descendant, linked_at
    FROM {EDGES} JOIN {DOWNFILL_DESCENDANTS} ON ancestor = disease_id
)"""

CONFLICTING_PAIRS = f"""
SELECT drug_id, disease_id,
    list_sort(list(DISTINCT via) FILTER (relation = 'indication')) AS indicated_via,
    list_sort(list(DISTINCT via) FILTER (relation = 'contraindication')) AS contraindicated_via,
    count(DISTINCT relation) FILTER (via = disease_id) = 2 AS direct
FROM {COVERING_ROWS} GROUP BY drug_id, disease_id HAVING count(DISTINCT relation) = 2
"""
