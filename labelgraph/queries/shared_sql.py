"""DuckDB SQL fragments shared by the queries of several jobs."""

ASCII_WHITESPACE = r"[ \t\n\v\f\r]"
UNICODE_WHITESPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

SOURCE_ORDER = "list_position(['FDA', 'EMA', 'PMDA'], source)"


def clean_name_sql(expr: str) -> str:
    """Return SQL that lowercases and trims a name, keeping ASCII letters, digits and spaces."""
    return f"trim(regexp_replace(lower({expr}), '[^a-z0-9 ]', '', 'g'), ' ')"


def strip_sql(expr: str, whitespace: str = ASCII_WHITESPACE) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def verdict(expr: str) -> str:
    """Return SQL that parses a reply as a boolean, or NULL if it is neither true nor false."""
    return f"CASE lower({strip_sql(expr)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def word_set_sql(expr: str) -> str:
    """Return SQL that extracts the distinct words of a cleaned name."""
    return f"list_distinct(regexp_extract_all({expr}, '[^ ]+'))"


ANSWERS = """(
    SELECT task, request, reply_id, response FROM replies WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY task, request ORDER BY reply_id DESC) = 1
)"""

EDGES = "(SELECT * FROM linked_rows WHERE drug_id LIKE '%:%' AND disease_id LIKE '%:%')"
INDICATIONS = f"(SELECT * FROM {EDGES} WHERE relation = 'indication')"
INDICATION_PAIRS = f"(SELECT DISTINCT drug_id, disease_id FROM {INDICATIONS})"

DEDUPLICATED_EDGES = f"""(
    SELECT * FROM {EDGES}
    QUALIFY row_number() OVER (
        PARTITION BY relation, drug_id, disease_id ORDER BY {SOURCE_ORDER}, row_id) = 1
)"""

GRAPHS = """(
    SELECT graph_name, drug AS drug_id, disease AS disease_id FROM graph_edges
    WHERE drug IS NOT NULL AND disease IS NOT NULL
)"""

SUBCLASS_EDGES = """(
    SELECT DISTINCT object AS parent, subject AS child FROM ontology_edges
    WHERE predicate = 'biolink:subclass_of' AND subject LIKE '%MONDO%' AND object LIKE '%MONDO%'
)"""
SUBCLASS_EDGES_WITH_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY parent) AS n_children FROM {SUBCLASS_EDGES})"
TERMS = "(SELECT id, name FROM ontology_nodes WHERE category = 'biolink:Disease')"


def transitive_closure_sql(edges: str) -> str:
    """Return SQL for a breadth-first transitive closure. A term in a cycle is its own ancestor."""
    return f"""(
    WITH RECURSIVE step AS {edges},
    found(ancestor, descendant, depth) USING KEY (ancestor, descendant) AS (
        SELECT parent, child, 1 FROM step
        UNION ALL
        SELECT DISTINCT f.ancestor, s.child, f.depth + 1
        FROM found f JOIN step s ON s.parent = f.descendant
        WHERE NOT EXISTS (
            SELECT 1 FROM recurring.found seen
            WHERE seen.ancestor = f.ancestor AND seen.descendant = s.child)
    )
    SELECT * FROM found
)"""


ANCESTRY = f"(SELECT * FROM {transitive_closure_sql(SUBCLASS_EDGES)} WHERE ancestor <> descendant)"
DOWNFILL_DESCENDANTS = f"""(
    SELECT * FROM {transitive_closure_sql(f"(SELECT * FROM {SUBCLASS_EDGES_WITH_COUNTS} WHERE n_children < 100)")}
    WHERE ancestor <> descendant
)"""
