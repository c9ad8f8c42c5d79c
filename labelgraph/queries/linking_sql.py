"""DuckDB reference queries for the linking jobs. Name search is a brute-force pairwise match."""

from labelgraph.queries.extraction_sql import EXTRACT_MENTIONS, LIST_ITEMS
from labelgraph.queries.shared_sql import (
    ANSWERS,
    INDICATIONS,
    clean_name_sql,
    strip_sql,
    verdict,
    word_set_sql,
)


def distinct_names_sql(drug_query: str, disease_query: str) -> str:
    """Build SQL that selects the distinct cleaned names from two single-column queries."""
    return f"""(
    SELECT DISTINCT entity_type, {clean_name_sql("raw")} AS name FROM (
        SELECT 'drug' AS entity_type, raw FROM ({drug_query}) AS drugs(raw)
        UNION ALL SELECT 'disease', raw FROM ({disease_query}) AS diseases(raw))
    WHERE name <> ''
)"""


def candidates(names: str, prefix: bool = False) -> str:
    """Build SQL that ranks all candidate identifiers for each row of the `names` relation."""
    return f"""(
    WITH sought AS (SELECT *, {word_set_sql("name")} AS words FROM {names}),
    known AS (
        SELECT entity_type, curie, label, {clean_name_sql("synonym")} AS term, {word_set_sql("term")} AS words
        FROM lexicon WHERE term <> ''
    ), matches AS (
        SELECT s.entity_type, name, curie, label, levenshtein(name, term) AS distance,
            CASE WHEN term = name THEN 'equal'
                WHEN {prefix} AND starts_with(term, name) THEN 'prefix'
                ELSE 'words' END AS match_kind,
            len(list_intersect(s.words, k.words)) / len(list_distinct(s.words || k.words)) AS score
        FROM sought s JOIN known k USING (entity_type)
        WHERE list_has_all(s.words, k.words) OR list_has_all(k.words, s.words)
            OR ({prefix} AND starts_with(term, name))
    ), best AS (
        SELECT * FROM matches QUALIFY row_number() OVER (
            PARTITION BY entity_type, name, curie
            ORDER BY match_kind, score DESC, distance, label) = 1
    )
    SELECT *, row_number() OVER (
        PARTITION BY entity_type, name ORDER BY match_kind, score DESC, distance, curie
    )::INT AS rank
    FROM best
)"""


def links(names: str) -> str:
    """Build SQL that links each row of the `names` relation to a canonical identifier."""
    return f"""(
    WITH wanted AS MATERIALIZED {names},
    chosen AS (
        SELECT w.entity_type, w.name, f.curie AS first_id, f.label AS first_label,
            coalesce({verdict("v.response")}, false) AS verified,
            if(verified, f.curie, o.curie) AS chosen_id
        FROM wanted w
        LEFT JOIN {candidates("wanted", prefix=True)} f
            ON f.entity_type = w.entity_type AND f.name = w.name AND f.rank = 1
        LEFT JOIN {ANSWERS} v
            ON v.task = 'verify_' || w.entity_type AND v.request = w.name || '|' || f.label
        LEFT JOIN {ANSWERS} c ON c.task = 'choose_' || w.entity_type AND c.request = w.name
        LEFT JOIN {candidates("wanted")} o ON o.entity_type = w.entity_type AND o.name = w.name
            AND o.rank <= 30 AND o.curie = {strip_sql("c.response")}
    )
    SELECT chosen.*, canonical_id AS final_id, canonical_label AS final_label,
        CASE WHEN first_id IS NULL THEN 'no_candidate' WHEN chosen_id IS NULL THEN 'no_match'
            WHEN canonical_id IS NULL THEN 'not_normalized' ELSE 'ok' END AS status
    FROM chosen LEFT JOIN equivalences ON curie = chosen_id AND canonical_id IS NOT NULL
)"""


NAMES = distinct_names_sql(
    "SELECT drug_name FROM passages",
    "SELECT unnest(string_split(response, '|')) FROM replies "
    "WHERE status = 'ok' AND task IN ('indication', 'contraindication')",
)

LOOKUP_CANDIDATES = f"""
SELECT entity_type, name, rank, curie, label, score FROM {candidates(NAMES)} WHERE rank <= 30
"""

BOUNDED_CANDIDATES = LOOKUP_CANDIDATES

RESOLVE_NAMES = f"""
SELECT entity_type, name, curie, label, match_kind
FROM {NAMES}
LEFT JOIN (FROM {candidates(NAMES, prefix=True)} WHERE rank = 1) USING (entity_type, name)
"""

LINK_ENTITIES = f"SELECT * FROM {links(NAMES)}"

BOUNDED_LINKS = LINK_ENTITIES

LINK_YIELD = f"""
SELECT entity_type, count(*) AS n_names, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'no_candidate') AS n_no_candidate,
    count(*) FILTER (status = 'no_match') AS n_no_match,
    count(*) FILTER (status = 'not_normalized') AS n_not_normalized,
    count(*) FILTER (chosen_id <> first_id) AS n_replaced
FROM ({LINK_ENTITIES}) GROUP BY ALL
"""

CANDIDATE_MENUS = f"""
SELECT entity_type, name, count(*) AS n_candidates,
    string_agg(rank || ': ' || curie || ' (' || label || ')', ';' || chr(10) ORDER BY rank) AS menu,
    string_agg(curie, '|' ORDER BY rank) AS option_ids,
    string_agg(label, '|' ORDER BY rank) AS option_labels
FROM ({LOOKUP_CANDIDATES}) GROUP BY ALL
"""

PREFER_NAMESPACE = f"""
SELECT name, curie, label, rank, contains(curie, 'RXCUI') AS preferred
FROM ({LOOKUP_CANDIDATES}) WHERE entity_type = 'drug' AND rank <= 10
QUALIFY row_number() OVER (PARTITION BY name ORDER BY preferred DESC, rank) = 1
"""

MISSPELLED_NAMES = f"""
WITH unresolved AS MATERIALIZED (
    SELECT entity_type, name FROM ({RESOLVE_NAMES}) WHERE curie IS NULL AND length(name) >= 8
), known AS (SELECT entity_type, curie, {clean_name_sql("synonym")} AS term FROM lexicon)
SELECT entity_type, name, curie, term AS synonym, levenshtein(name, term)::INT AS distance
FROM unresolved JOIN known USING (entity_type) WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY entity_type, name ORDER BY distance, curie, term) = 1
"""

UNRESOLVED_WORKLIST = f"""
WITH mentions AS MATERIALIZED ({EXTRACT_MENTIONS}),
uses AS (
    SELECT passage_id, 'drug' AS entity_type, {clean_name_sql("drug_name")} AS name FROM mentions
    UNION ALL SELECT passage_id, 'disease', disease_name FROM mentions
), costs AS (
    SELECT entity_type, name, status, first_label, count(*) AS n_mentions,
        count(DISTINCT passage_id) AS n_passages, min(passage_id) AS example_passage_id
    FROM uses JOIN ({LINK_ENTITIES}) USING (entity_type, name) WHERE status <> 'ok' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY n_passages DESC, name) AS priority
FROM costs
"""

TOP_HITS = f"""(
    WITH items AS MATERIALIZED {LIST_ITEMS},
    hits AS MATERIALIZED (
        FROM {candidates(distinct_names_sql("SELECT drug_name FROM items", "SELECT item FROM items"))}
        WHERE rank = 1
    )
    SELECT passage_id, pos, source, relation, drug_name, a.curie AS drug_id, a.label AS drug_label,
        item AS disease_name, b.curie AS disease_id, b.label AS disease_label, source_list
    FROM items
    LEFT JOIN hits a ON a.entity_type = 'drug' AND a.name = {clean_name_sql("drug_name")}
    LEFT JOIN hits b ON b.entity_type = 'disease' AND b.name = {clean_name_sql("item")}
)"""

TOP_HIT_INDICATIONS = f"""
SELECT * EXCLUDE (relation, source_list) FROM {TOP_HITS}
WHERE relation = 'indication' AND disease_id IS NOT NULL
"""

TOP_HIT_CONTRAINDICATIONS = f"""
SELECT * EXCLUDE (relation, source) FROM {TOP_HITS} WHERE relation = 'contraindication'
"""

FAILED_NAMES = distinct_names_sql(
    "SELECT drug_name FROM linked_rows WHERE drug_id = 'Error'",
    "SELECT disease_name FROM linked_rows WHERE disease_id = 'Error'",
)

REPAIR_UNRESOLVED = f"""
WITH hits AS MATERIALIZED (FROM {candidates(FAILED_NAMES, prefix=True)} WHERE rank = 1)
SELECT row_id,
    coalesce(a.curie, drug_id) AS drug_id, coalesce(a.label, drug_label) AS drug_label,
    a.curie IS NOT NULL AS drug_repaired,
    coalesce(b.curie, disease_id) AS disease_id, coalesce(b.label, disease_label) AS disease_label,
    b.curie IS NOT NULL AS disease_repaired
FROM linked_rows
LEFT JOIN hits a ON a.entity_type = 'drug'
    AND a.name = if(drug_id = 'Error', {clean_name_sql("drug_name")}, NULL)
LEFT JOIN hits b ON b.entity_type = 'disease'
    AND b.name = if(disease_id = 'Error', {clean_name_sql("disease_name")}, NULL)
"""

RENORMALIZE_EDGES = """
SELECT row_id, drug_id, disease_id,
    a.canonical_id AS curie_drug, a.canonical_label AS curie_label_drug,
    b.canonical_id AS curie_disease, b.canonical_label AS curie_label_disease
FROM linked_rows
LEFT JOIN equivalences a ON a.curie = drug_id AND a.canonical_id IS NOT NULL
LEFT JOIN equivalences b ON b.curie = disease_id AND b.canonical_id IS NOT NULL
"""

SETTLE_IDENTIFIERS = """
WITH RECURSIVE walks(curie, path) AS (
    SELECT curie, [curie] FROM equivalences
    UNION ALL
    SELECT w.curie, list_append(w.path, e.canonical_id)
    FROM walks w JOIN equivalences e ON e.curie = w.path[-1]
    WHERE NOT list_contains(w.path, e.canonical_id)
), ends AS (
    SELECT curie, arg_max(path[-1], len(path)) AS last, max(len(path)) AS n FROM walks GROUP BY 1
)
SELECT ends.curie,
    CASE WHEN canonical_id IS NULL THEN 'dangling' WHEN canonical_id = last THEN 'ok'
        ELSE 'cycle' END AS status,
    if(status = 'ok', last, NULL) AS final_id,
    if(status = 'ok', canonical_label, NULL) AS final_label,
    if(status = 'ok', n - 1, NULL)::INT AS hops
FROM ends LEFT JOIN equivalences e ON e.curie = last
"""

APPLY_OVERRIDES = """
SELECT row_id, if(override_id IS NULL, drug_id, curie) AS drug_id,
    if(override_id IS NULL, drug_label, curie_label) AS drug_label, override_id
FROM linked_rows LEFT JOIN drug_overrides USING (source, drug_name)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY override_id DESC) = 1
"""

PROPOSE_IDS = f"""
WITH asked AS (
    SELECT DISTINCT disease_name, disease_id, {strip_sql("response")} AS answer
    FROM linked_rows
    LEFT JOIN {ANSWERS} ON task = 'propose' AND request = disease_name || '|' || disease_id
    WHERE disease_name IS NOT NULL AND disease_id LIKE '%:%'
), judged AS (
    SELECT *, CASE WHEN answer IS NULL THEN 'no_answer' WHEN answer = disease_id THEN 'confirmed'
        WHEN answer IN (SELECT curie FROM lexicon WHERE entity_type = 'disease') THEN 'changed'
        ELSE 'no_match' END AS outcome
    FROM asked
)
SELECT disease_name, disease_id, outcome,
    if(outcome IN ('confirmed', 'changed'), answer, NULL) AS proposed_id
FROM judged
"""

JUDGE_SUFFICIENCY = f"""
SELECT disease_name, disease_label, count(*) AS n_rows, response AS answer,
    {verdict("response")} AS sufficient
FROM {INDICATIONS}
LEFT JOIN {ANSWERS} ON task = 'sufficient' AND request = disease_name || '|' || disease_label
WHERE disease_name IS NOT NULL AND disease_label IS NOT NULL GROUP BY ALL
"""


def _json_string_sql(value: str, path: str) -> str:
    return f"if(json_type({value}, '{path}') = 'VARCHAR', {value} ->> '{path}', NULL)"


PARSE_LOOKUP_REPLIES = f"""
WITH parsed AS (
    SELECT replace(task, 'lookup_', '') AS entity_type, request AS name,
        try_cast(response AS JSON) AS body, body -> '$[*]' AS hits,
        CASE WHEN json_type(body) IS DISTINCT FROM 'ARRAY' THEN 'error'
            WHEN len(hits) = 0 THEN 'no_match'
            WHEN list_distinct(json_type(body, '$[*]')) = ['OBJECT'] THEN 'ok'
            ELSE 'error' END AS status
    FROM {ANSWERS} WHERE task IN ('lookup_drug', 'lookup_disease')
)
SELECT entity_type, name, rank::INT AS rank, status,
    {_json_string_sql("hit", "$.curie")} AS curie, {_json_string_sql("hit", "$.label")} AS label
FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS rank FROM parsed)
WHERE status = 'ok'
UNION ALL SELECT entity_type, name, 0, status, NULL, NULL FROM parsed WHERE status <> 'ok'
"""

PARSE_NORMALIZER_REPLIES = f"""
WITH parsed AS (
    SELECT request AS curie, try_cast(response AS JSON) AS body,
        (body -> '$.*')[list_position(json_keys(body), request)] AS entry,
        {_json_string_sql("entry", "$.id.identifier")} AS canonical_id
    FROM {ANSWERS} WHERE task = 'normalize'
)
SELECT curie,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'error'
        WHEN canonical_id IS NULL THEN 'no_match' ELSE 'ok' END AS status,
    canonical_id, if(status = 'ok', {_json_string_sql("entry", "$.id.label")}, NULL) AS canonical_label
FROM parsed
"""
