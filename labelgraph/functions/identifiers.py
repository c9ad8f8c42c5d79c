"""Column expressions for identifiers, identifier pairs and regulators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    call_function,
    concat,
    lit,
    when,
)

from labelgraph.functions import ColumnOrName, as_column
from labelgraph.schemas import REGULATORS

PAIR_SEPARATOR = "|"


def is_curie(identifier: ColumnOrName) -> Column:
    """Check for the CURIE form `PREFIX:local`. Failure markers such as `Error` do not match."""
    return as_column(identifier).contains(":")


def is_linked() -> Column:
    """Check whether `drug_id` and `disease_id` are both CURIEs. Filters treat null as false."""
    return is_curie("drug_id") & is_curie("disease_id")


def pair_key(
    left: ColumnOrName = "drug_id", right: ColumnOrName = "disease_id"
) -> Column:
    """Return the composite key `left|right`, or null if either side is null."""
    return concat(left, lit(PAIR_SEPARATOR), right)


def regulator_rank(source: ColumnOrName = "source") -> Column:
    """Return the source's zero-based precedence in `REGULATORS`. Other sources rank last."""
    source = as_column(source)
    rank = when(source == REGULATORS[0], 0)
    for position, regulator in enumerate(REGULATORS[1:], start=1):
        rank = rank.when(source == regulator, position)
    return rank.otherwise(len(REGULATORS))


def regulator_flags(source: ColumnOrName = "source") -> dict[str, Column]:
    """Return boolean columns `fda`, `ema` and `pmda` that flag each regulator's rows."""
    return {
        regulator.lower(): as_column(source) == regulator for regulator in REGULATORS
    }


def regulator_bit(source: ColumnOrName = "source") -> Column:
    """Encode a regulator as one bit, so `bit_or` can aggregate a set into a fixed-size bitmask."""
    return call_function("shiftleft", lit(1), regulator_rank(source))


def decode_regulator_bits(bitmask: ColumnOrName) -> Column:
    """Return the sorted names of the regulators whose `regulator_bit` is set."""
    names = [
        when(bit_get(bitmask, lit(REGULATORS.index(regulator))) == 1, regulator)
        for regulator in sorted(REGULATORS)
    ]
    return array_compact(array(*names))
