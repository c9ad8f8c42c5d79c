"""Input table schemas and the constants shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INDICATION = "indication"
CONTRAINDICATION = "contraindication"
RELATIONS = (INDICATION, CONTRAINDICATION)

DRUG = "drug"
DISEASE = "disease"
ENTITY_TYPES = (DRUG, DISEASE)

# The US, EU and Japanese regulators, in order of precedence when they list the same pair.
REGULATORS = ("FDA", "EMA", "PMDA")

PAIR_KEY = ["drug_id", "disease_id"]
RELATION_PAIR_KEY = ["relation", *PAIR_KEY]
NAME_KEY = ["entity_type", "name"]

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a struct type with the given nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLES = {
    "label_archives": struct(
        archive_id=LONG,
        folder=STRING,
        file_name=STRING,
        received_at=TIMESTAMP,
        content=BINARY,
    ),
    "approval_files": struct(
        file_id=LONG, source=STRING, file_name=STRING, content=BINARY
    ),
    "drug_overrides": struct(
        override_id=LONG,
        source=STRING,
        drug_name=STRING,
        curie=STRING,
        curie_label=STRING,
    ),
    "passages": struct(
        passage_id=LONG,
        source=STRING,
        relation=STRING,
        drug_name=STRING,
        text=STRING,
        mined_at=TIMESTAMP,
    ),
    "replies": struct(
        reply_id=LONG,
        task=STRING,
        request=STRING,
        status=STRING,
        response=STRING,
        replied_at=TIMESTAMP,
        latency_ms=INT,
    ),
    "lexicon": struct(curie=STRING, label=STRING, synonym=STRING, entity_type=STRING),
    "equivalences": struct(curie=STRING, canonical_id=STRING, canonical_label=STRING),
    "ontology_nodes": struct(id=STRING, category=STRING, name=STRING),
    "ontology_edges": struct(subject=STRING, predicate=STRING, object=STRING),
    "curated_lists": struct(list_name=STRING, curie=STRING, curie_label=STRING),
    "linked_rows": struct(
        row_id=LONG,
        source=STRING,
        relation=STRING,
        drug_name=STRING,
        drug_id=STRING,
        drug_label=STRING,
        disease_name=STRING,
        disease_id=STRING,
        disease_label=STRING,
        text=STRING,
        linked_at=TIMESTAMP,
    ),
    "graph_edges": struct(graph_name=STRING, drug=STRING, disease=STRING),
}

# Maps a declared type to a type that other writers produce and Spark can read as the declared one.
COMPATIBLE_TYPES = {"bigint": "int", "timestamp": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema` and return it, or raise `SchemaError` with all mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            COMPATIBLE_TYPES.get(expected_type),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
