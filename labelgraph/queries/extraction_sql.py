"""DuckDB reference queries for the extraction jobs."""

from labelgraph.queries.shared_sql import (
    ANSWERS,
    ASCII_WHITESPACE,
    UNICODE_WHITESPACE,
    clean_name_sql,
    strip_sql,
    verdict,
)

NORMALIZE_PASSAGE_TEXT = f"""
SELECT passage_id,
    trim(regexp_replace(text, '{ASCII_WHITESPACE}+', ' ', 'g'), ' ') AS tidy,
    trim(regexp_replace(
        regexp_replace(text, '<[^>]+>', ' ', 'g'), '{UNICODE_WHITESPACE}+', ' ', 'g'), ' ') AS plain
FROM passages
"""

INGREDIENT_SETS = r"""
WITH written AS (
    SELECT drug_name,
        if(drug_name = 'set()', '', regexp_replace(drug_name, '[{}\[\]'']', '', 'g')) AS bare
    FROM passages WHERE source = 'FDA' AND drug_name IS NOT NULL
), parsed AS (
    SELECT drug_name, list_sort(list_distinct(
        [trim(piece, ' ') FOR piece IN string_split(bare, ',') IF trim(piece, ' ') <> '']
    )) AS ingredients
    FROM written
)
SELECT '[' || coalesce(array_to_string(ingredients, ', '), '') || ']' AS spelling, ingredients,
    count(DISTINCT drug_name) AS n_spellings, count(*) AS n_passages
FROM parsed GROUP BY ingredients
"""

DISEASE_LISTS = f"""(
    SELECT p.*, a.response FROM passages p
    LEFT JOIN {ANSWERS} a ON a.task = p.relation AND a.request = sha256(nullif(p.text, ''))
)"""

EXTRACT_MENTIONS = f"""
WITH items AS (
    SELECT *, unnest(pieces) AS item, generate_subscripts(pieces, 1) - 1 AS pos
    FROM (SELECT *, string_split(response, '|') AS pieces FROM {DISEASE_LISTS})
)
SELECT passage_id, pos::INT AS pos, source, relation, drug_name, {clean_name_sql("item")} AS disease_name
FROM items
WHERE item NOT IN ('ERROR', 'LLM EXTRACTION ERROR') AND disease_name NOT IN ('', 'none')
"""

EXTRACTION_YIELD = f"""
WITH found AS (SELECT passage_id, count(*) AS n FROM ({EXTRACT_MENTIONS}) GROUP BY ALL),
classed AS (
    SELECT source, relation, coalesce(n, 0) AS n,
        CASE WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN response IS NULL OR response = 'LLM EXTRACTION ERROR' THEN 'failed'
            WHEN n > 0 THEN 'found' ELSE 'none' END AS outcome
    FROM {DISEASE_LISTS} LEFT JOIN found USING (passage_id)
)
SELECT source, relation, count(*) AS n_passages,
    count(*) FILTER (outcome = 'missing') AS n_missing,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'none') AS n_none,
    count(*) FILTER (outcome = 'found') AS n_found,
    sum(n)::BIGINT AS n_mentions
FROM classed GROUP BY ALL
"""

LIST_ITEMS = rf"""(
    WITH lists AS (
        SELECT p.*, a.response AS source_list, string_split(
            regexp_replace(a.response, '[\[\]'']', '', 'g'), if(a.task = 'indication', '|', ',')
        ) AS pieces
        FROM passages p JOIN {ANSWERS} a ON a.request = sha256(p.text) AND a.task = if(
            p.source = 'EMA' OR p.relation = 'contraindication', 'bracket_list', 'indication')
        WHERE p.text <> ''
    ), tagged AS (
        SELECT *, replace(upper({strip_sql("piece", UNICODE_WHITESPACE)}), ' ' || chr(10), '') AS whole
        FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n FROM lists)
    )
    SELECT passage_id, (n - 1)::INT AS pos, source, relation, drug_name, source_list,
        replace(whole, ' (PREVENTATIVE)', '') AS item, item <> whole AS preventative
    FROM tagged WHERE item NOT IN ('', 'NONE', 'NON-THERAPEUTIC', 'LLM INGEST RETURNED ERROR')
)"""

SPLIT_LIST_LITERALS = f"SELECT passage_id, pos, item, preventative FROM {LIST_ITEMS}"


def _tokenize_sql(text_expr: str) -> str:
    normalized_expr = f"regexp_replace({text_expr}, '{UNICODE_WHITESPACE}', ' ', 'g')"
    return f"regexp_extract_all({clean_name_sql(normalized_expr)}, '[^ ]+')"


LEXICON_MENTIONS = f"""
WITH phrases AS (
    SELECT {_tokenize_sql("synonym")} AS words, min(curie) AS curie, count(DISTINCT curie) AS n_curies
    FROM lexicon WHERE entity_type = 'disease' GROUP BY 1 HAVING len(words) > 0
), places AS (
    SELECT passage_id, words, generate_subscripts(words, 1) AS place
    FROM (SELECT passage_id, {_tokenize_sql("text")} AS words FROM passages)
), runs AS (
    SELECT passage_id, place, n, words[place:place + n - 1] AS words
    FROM places, (SELECT DISTINCT len(words) AS n FROM phrases)
    WHERE place + n - 1 <= len(places.words)
), matches AS MATERIALIZED (SELECT * FROM runs JOIN phrases USING (words))
SELECT passage_id, (place - 1)::INT AS word_pos, array_to_string(words, ' ') AS phrase,
    curie, n_curies
FROM matches m
WHERE NOT EXISTS (
    SELECT 1 FROM matches o WHERE o.passage_id = m.passage_id
        AND o.n > m.n AND o.place <= m.place AND o.place + o.n >= m.place + m.n)
"""

CLINICAL_CONTEXT = rf"""
WITH answers AS (
    SELECT request, try_cast(
        regexp_replace({strip_sql("response")}, '^```json|```$', '', 'g') AS JSON) AS body
    FROM {ANSWERS} WHERE task = 'context'
), entries AS (
    SELECT request, unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS entry_pos
    FROM (
        SELECT request, if(json_type(body) = 'ARRAY', body -> '$[*]', [body]) AS list
        FROM answers WHERE body IS NOT NULL)
), contexts AS (
    SELECT *, unnest(entry -> '$.context[*]') AS qualifiers,
        generate_subscripts(entry -> '$.context[*]', 1) - 1 AS context_pos
    FROM entries
), members AS (
    SELECT *, unnest(json_keys(qualifiers)) AS qualifier, unnest(qualifiers -> '$.*') AS member
    FROM contexts
), malformed AS (
    SELECT request FROM entries
    WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
        OR json_type(entry, '$.drug') NOT IN ('VARCHAR', 'NULL')
        OR json_type(entry, '$.disease') NOT IN ('VARCHAR', 'NULL')
        OR json_type(entry, '$.context') NOT IN ('ARRAY', 'NULL')
    UNION SELECT request FROM contexts WHERE json_type(qualifiers) IS DISTINCT FROM 'OBJECT'
    UNION SELECT request FROM members WHERE json_type(member) NOT IN ('VARCHAR', 'NULL')
)
SELECT passage_id, entry_pos::INT AS entry_pos, context_pos::INT AS context_pos, qualifier,
    entry ->> '$.drug' AS drug, entry ->> '$.disease' AS disease, member ->> '$' AS value
FROM passages JOIN members ON request = sha256(text)
WHERE relation = 'indication' AND text <> '' AND request NOT IN (SELECT request FROM malformed)
"""

TAG_DRUGS = f"""
WITH names AS (
    SELECT {clean_name_sql("drug_name")} AS name, count(*) AS n_passages FROM passages GROUP BY 1
)
SELECT name, n_passages,
    {verdict("a.response")} AS is_allergen, {verdict("d.response")} AS is_diagnostic_agent
FROM names
LEFT JOIN {ANSWERS} a ON a.task = 'allergen' AND a.request = name
LEFT JOIN {ANSWERS} d ON d.task = 'diagnostic' AND d.request = name
WHERE name <> ''
"""
