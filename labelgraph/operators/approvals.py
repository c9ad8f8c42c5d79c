"""Filter approval records to those eligible as evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper, when

AUTHORISED = "authorised"
NOT_REFUSED = "not_refused"


def _is_eligible_ema_record(policy: str) -> Column:
    status = col("authorisation_status")
    status_filters = {
        AUTHORISED: status.eqNullSafe("Authorised"),
        NOT_REFUSED: ~status.eqNullSafe("Refused"),
    }
    if policy not in status_filters:
        raise ValueError(
            f"policy must be one of {', '.join(status_filters)}, not {policy!r}"
        )
    return col("category").eqNullSafe("Human") & status_filters[policy]


def _is_eligible_pmda_record() -> Column:
    return col("drug_name").isNotNull() & col("text").isNotNull()


def is_eligible_approval(ema_policy: str = AUTHORISED) -> Column:
    """Return whether an EMA or PMDA record is eligible. The result is never null."""
    return when(col("source") == "EMA", _is_eligible_ema_record(ema_policy)).otherwise(
        _is_eligible_pmda_record()
    )


def standardize_ema(records: DataFrame, policy: str = AUTHORISED) -> DataFrame:
    """Keep human products that satisfy `policy`, upper-casing drug names under `not_refused`."""
    eligible = records.filter(_is_eligible_ema_record(policy))
    return (
        eligible.withColumn("drug_name", upper("drug_name"))
        if policy == NOT_REFUSED
        else eligible
    )


def standardize_pmda(records: DataFrame) -> DataFrame:
    """Keep PMDA (Japan) records that have both an ingredient and its indications."""
    return records.filter(_is_eligible_pmda_record())


def standardize_approvals(
    records: DataFrame, ema_policy: str = AUTHORISED
) -> DataFrame:
    """Select the identifiers, source, drug name and text of eligible EMA and PMDA records."""
    eligible = records.filter(is_eligible_approval(ema_policy))
    return eligible.select("file_id", "row_no", "source", "drug_name", "text")
