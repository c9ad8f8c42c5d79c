"""DuckDB reference queries for the export jobs."""

EXPORT_DELIMITED = """
SELECT row_id, source, relation,
    nullif(drug_name, '') AS drug_name, nullif(drug_id, '') AS drug_id,
    nullif(drug_label, '') AS drug_label, nullif(disease_name, '') AS disease_name,
    nullif(disease_id, '') AS disease_id, nullif(disease_label, '') AS disease_label,
    nullif(text, '') AS text, linked_at
FROM linked_rows
"""

SINGLE_FILE_LIST = """
SELECT row_number() OVER (ORDER BY row_id) AS row_no,
    nullif(COLUMNS(* EXCLUDE (row_id, linked_at)), '')
FROM linked_rows
"""
