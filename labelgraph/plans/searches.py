"""Persistent name search cache for builds that pause during linking to wait for the model."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame

from labelgraph.operators import search
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.stored import (
    current_version,
    stamp,
    fingerprint_rows,
    write_table,
)


class SearchCache:
    """Caches `search.search_for_linking` results, keyed by names, lexicon and candidate count."""

    def __init__(self, inputs: Inputs, outputs: Outputs):
        self.inputs = inputs
        self.outputs = outputs

    def __call__(
        self, names: DataFrame, lexicon: DataFrame, k: int, bounded: bool | None = None
    ) -> search.LinkingSearch:
        spark = self.inputs.spark
        lexicon_stamp = stamp(spark, self.inputs.path("lexicon"))

        def search_with_cache(
            table: str, n_candidates: int, prefix: bool, query_names: DataFrame
        ) -> DataFrame:
            key_parts = lexicon_stamp, n_candidates, fingerprint_rows(query_names)
            cache_key = hashlib.sha256(repr(key_parts).encode()).hexdigest()[:12]
            version = current_version(spark, self.outputs.path(table))
            if version and version.tag == cache_key:
                return self.outputs.read(table)
            candidates = search.candidates(
                query_names, lexicon, n_candidates, prefix, bounded
            )
            return write_table(candidates, self.outputs.path(table), cache_key)

        first_hits = search_with_cache("first_hits", 1, True, names)
        return search.LinkingSearch(
            first_hits, partial(search_with_cache, "candidates", k, False)
        )
