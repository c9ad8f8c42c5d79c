"""Near spellings: an exact edit-distance join that compares only likely pairs."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    levenshtein,
    right,
    substr,
    xxhash64,
)

from labelgraph.functions import prevent_filter_pushdown
from labelgraph.operators.lookup import SYNONYM, clean_lexicon
from labelgraph.operators.ordering import first_row
from labelgraph.schemas import NAME_KEY

MAX_EDITS = 2
MIN_LENGTH = 8
CHUNKS = 8


def _with_signatures(strings: DataFrame, column: str, max_growth: int) -> DataFrame:
    """Add one `signature` per way of leaving two chunks out of a synonym.

    A synonym is cut into `CHUNKS` even chunks. A name is cut as the synonym that it would stem
    from if the two chunks left out had grown by `grow_a` and `grow_b` characters.
    """
    growths = range(-max_growth, max_growth + 1)
    cuts = [
        f"named_struct('a', {a}, 'b', {b}, 'grow_a', {grow_a}, 'grow_b', {grow_b})"
        for a, b in combinations(range(CHUNKS), 2)
        for grow_a, grow_b in product(growths, growths)
        if abs(grow_a) + abs(grow_b) <= max_growth
    ]
    a, b, grow_a, grow_b = map(col, ["a", "b", "grow_a", "grow_b"])
    size = length(column) - grow_a - grow_b
    start_a, end_a, start_b, end_b = (
        (chunk * size / CHUNKS).cast("int") for chunk in (a, a + 1, b, b + 1)
    )
    head = left(column, start_a)
    middle = substr(column, end_a + grow_a + 1, start_b - end_a)
    tail = right(column, size - end_b)
    signature = xxhash64("entity_type", size, a, b, head, middle, tail)
    cut = strings.selectExpr("*", f"inline(array({', '.join(cuts)}))")
    return cut.select(*strings.columns, signature.alias("signature"))


def suggest_spellings(
    names: DataFrame, lexicon: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """For each name of `min_length` or more, the nearest synonym within two edits, if any.

    Two edits touch at most two chunks of a synonym, so a name and each of its near spellings
    agree on everything outside some two chunks. Joining on that misses none.
    """
    synonyms = (
        clean_lexicon(lexicon).groupBy(*SYNONYM).agg(F.min("curie").alias("curie"))
    )
    long_names = names.select(*NAME_KEY).filter(length("name") >= min_length)
    probes = _with_signatures(long_names, "name", MAX_EDITS)
    index = _with_signatures(synonyms, "synonym", 0)
    # No broadcast: both sides are far larger than their tables, which size estimates do not see.
    pairs = probes.join(index.hint("merge"), ["signature", "entity_type"])
    distance = levenshtein("name", "synonym", MAX_EDITS)
    once = pairs.select(*NAME_KEY, "curie", "synonym").distinct()
    near = once.withColumn("distance", prevent_filter_pushdown(distance)).filter(
        "distance >= 0"
    )
    return first_row(near, NAME_KEY, ["distance", "curie", "synonym"])
