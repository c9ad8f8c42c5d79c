"""Name search that selects a strategy by lexicon size. Both strategies return the same rows.

Scoring every match in one pass takes the fewest stages and is best for a small lexicon. In a large
one, a common word matches so many synonyms that the extra stages of a bounded search pay off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from labelgraph.operators import lookup
from labelgraph.operators.bounded_lookup import SynonymIndex
from labelgraph.operators.joins import attach, estimate_size_bytes
from labelgraph.runtime import materialize
from labelgraph.schemas import NAME_KEY

LARGEST_ONE_PASS_LEXICON = 16 << 20


def _should_use_bounded_search(lexicon: DataFrame, bounded: bool | None) -> bool:
    return (
        estimate_size_bytes(lexicon) > LARGEST_ONE_PASS_LEXICON
        if bounded is None
        else bounded
    )


def candidates(
    names: DataFrame,
    lexicon: DataFrame,
    k: int,
    prefix: bool = False,
    bounded: bool | None = None,
) -> DataFrame:
    """Return the same rows as `lookup.lookup_candidates`. `bounded` overrides the size heuristic."""
    if _should_use_bounded_search(lexicon, bounded):
        return SynonymIndex(lexicon, k).candidates(names, k, prefix)
    return lookup.lookup_candidates(names, lexicon, k, prefix)


def resolve_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join each name to its top prefix search hit, with nulls for unmatched names."""
    hits = candidates(names, lexicon, k=1, prefix=True)
    return names.join(hits.drop("rank", "score"), NAME_KEY, "left")


class LinkingSearch(NamedTuple):
    """The top prefix search hit per name, and a function to get candidates for a subset of names."""

    first_hits: DataFrame
    candidates_of: Callable[[DataFrame], DataFrame]


Searcher = Callable[[DataFrame, DataFrame, int, bool | None], LinkingSearch]


def search_for_linking(
    names: DataFrame, lexicon: DataFrame, k: int, bounded: bool | None = None
) -> LinkingSearch:
    """Build both searches for entity linking. The second gives `k` candidates, without prefix search.

    A bounded search resolves most top hits by exact synonym match, and looks up further
    candidates only on demand.
    """
    if _should_use_bounded_search(lexicon, bounded):
        index = SynonymIndex(lexicon, k)
        return LinkingSearch(
            index.candidates(names, 1, True), partial(index.candidates, k=k)
        )
    matches = materialize(
        lookup.match_concepts(names, lexicon, k, prefix=True), "matches"
    )
    return LinkingSearch(
        lookup.rank_concepts(matches, k=1, prefix=True),
        lambda subset: lookup.rank_concepts(
            attach(matches, subset, NAME_KEY, "left_semi"), k
        ),
    )
