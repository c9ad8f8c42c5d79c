"""DuckDB SQL for the expected contents of the streaming tables once all input is processed."""

from labelgraph.queries.hierarchy_sql import COVERING_ROWS
from labelgraph.queries.shared_sql import ANSWERS, EDGES, DEDUPLICATED_EDGES

STREAM_MERGED_LIST = f"""
SELECT relation, drug_id, disease_id, f.row_id, f.drug_label, f.disease_label,
    bool_or(e.source = 'FDA') AS fda, bool_or(e.source = 'EMA') AS ema,
    bool_or(e.source = 'PMDA') AS pmda, count(*) AS n_rows, max(e.linked_at) AS last_seen
FROM {DEDUPLICATED_EDGES} f JOIN {EDGES} e USING (relation, drug_id, disease_id) GROUP BY ALL
"""

STREAM_DOWNFILL = f"""
SELECT relation, drug_id, disease_id, bool_and(via <> disease_id) AS inferred,
    min(linked_at) AS first_seen
FROM {COVERING_ROWS} GROUP BY ALL
"""

STREAM_ANSWER_CACHE = f"""
SELECT task, request, a.reply_id IS NOT NULL AS answered, a.reply_id, a.response,
    count(DISTINCT r.reply_id) AS n_attempts,
    count(DISTINCT r.reply_id) FILTER (status <> 'ok') AS n_errors
FROM replies r LEFT JOIN {ANSWERS} a USING (task, request) GROUP BY ALL
"""

STREAM_PASSAGE_ANSWERS = f"""
SELECT passage_id,
    CASE WHEN answered THEN 'answered' WHEN NOT answered THEN 'failed' ELSE 'pending' END AS state,
    reply_id, response
FROM passages LEFT JOIN ({STREAM_ANSWER_CACHE}) ON task = relation AND request = sha256(text)
WHERE text <> ''
"""

STREAM_CALL_HEALTH = """
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY task, floor(epoch(replied_at) / 60)) AS in_minute
    FROM (SELECT DISTINCT * FROM replies)
)
SELECT task, to_timestamp(floor(epoch(replied_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_calls, count(*) FILTER (status <> 'ok') AS n_errors,
    avg(latency_ms) AS mean_latency_ms, max(in_minute) AS peak_per_minute
FROM calls GROUP BY ALL
"""
