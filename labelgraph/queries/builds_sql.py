"""DuckDB reference queries for the builds that start from input tables."""

from labelgraph.queries.extraction_sql import EXTRACT_MENTIONS
from labelgraph.queries.hierarchy_sql import DOWNFILL_EDGES
from labelgraph.queries.linking_sql import LINK_ENTITIES
from labelgraph.queries.reports_sql import NOVEL_PAIRS
from labelgraph.queries.shared_sql import clean_name_sql

BUILD_PAIRS = f"""
WITH finals AS MATERIALIZED (FROM ({LINK_ENTITIES}) WHERE status = 'ok')
SELECT relation, a.final_id AS drug_id, b.final_id AS disease_id,
    min(passage_id) AS passage_id, count(*) AS n_mentions
FROM ({EXTRACT_MENTIONS})
JOIN finals a ON a.entity_type = 'drug' AND a.name = {clean_name_sql("drug_name")}
JOIN finals b ON b.entity_type = 'disease' AND b.name = disease_name
GROUP BY ALL
"""

BUILD_RELEASE = f"""
WITH downfilled AS MATERIALIZED ({DOWNFILL_EDGES}),
contents AS (
    SELECT relation || 's' AS asset, drug_id, disease_id FROM downfilled WHERE NOT inferred
    UNION ALL SELECT relation || 's_downfilled', drug_id, disease_id FROM downfilled
    UNION ALL SELECT 'training_pairs', drug_id, disease_id FROM downfilled WHERE NOT inferred
    UNION ALL SELECT 'novel_edges', * FROM {NOVEL_PAIRS}
), assets AS (
    SELECT unnest(['indications', 'contraindications', 'indications_downfilled',
        'contraindications_downfilled', 'training_pairs', 'novel_edges']) AS asset
)
SELECT asset, count(drug_id) AS n_rows, count(DISTINCT drug_id) AS n_drugs,
    count(DISTINCT disease_id) AS n_diseases
FROM assets LEFT JOIN contents USING (asset) GROUP BY asset
"""
