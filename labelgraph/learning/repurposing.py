"""Drug repurposing: recommend new indications for known drugs.

Related drugs share indications. Label propagation over the drug-disease graph clusters drugs into
families, and each drug's recommendations are the diseases treated by the rest of its family. Every
step is linear in the number of pairs: drugs and diseases are never compared pairwise, yet each
drug's top candidates are identical to those from exhaustively scoring all diseases.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    xxhash64,
)

from labelgraph.operators.joins import attach, union_tables
from labelgraph.operators.ordering import number_rows, top_k_per_key
from labelgraph.runtime import materialize
from labelgraph.schemas import INDICATION, PAIR_KEY
from labelgraph.sources.folders import Outputs

# Each drug's initial family is seeded from its disease whose drug count is closest to this value.
SEED_FAMILY_SIZE = 8
NUM_PASSES = 3

# Scale votes to integers so that their sums do not depend on row order.
VOTE_SCALE = 1_000_000

# ID of the pseudo-family containing all drugs. Real families have odd IDs.
GLOBAL_FAMILY_ID = 0

RANKS_PER_TASK = 100_000


class RepurposingModel(NamedTuple):
    """Drug family assignments and per-family disease rankings.

    `families` has columns `drug_id, family`; `rankings` has `family, disease_id, score, place`.
    """

    families: DataFrame
    rankings: DataFrame

    def save(self, outputs: Outputs) -> RepurposingModel:
        """Save both tables and return a model backed by the saved data."""
        return RepurposingModel(**outputs.save_all(**self._asdict()))

    @classmethod
    def load(cls, outputs: Outputs) -> RepurposingModel:
        """Load a saved model from an output folder."""
        return cls(*map(outputs.read, cls._fields))

    def by_popularity(self) -> RepurposingModel:
        """Return a popularity baseline that recommends the diseases treated by the most drugs."""
        return self._replace(
            families=self.families.withColumn("family", lit(GLOBAL_FAMILY_ID))
        )


def _select_family_by_vote(df: DataFrame, key_col: str, weight: Column) -> DataFrame:
    """Return the `family` with the most weighted `votes` for each key."""
    totals = df.groupBy(key_col, "family").agg(F.sum(weight).alias("votes"))
    best = totals.groupBy(key_col).agg(F.max(struct("votes", "family")).alias("best"))
    return best.select(key_col, "best.*")


def cluster_drugs(pairs: DataFrame, n_passes: int = NUM_PASSES) -> DataFrame:
    """Assign each drug to a `family` using label propagation.

    `pairs` must be distinct and include each disease's `n_drugs`. In each pass, a disease takes
    the most common family among its drugs. Its vote for that family is weighted by the share of
    its other drugs in the family, so diseases treated by many unrelated drugs have little weight.
    """
    distance = F.abs(log(col("n_drugs") / SEED_FAMILY_SIZE))
    seed = struct(distance, xxhash64("disease_id").bitwiseOR(1).alias("family"))
    families = pairs.groupBy("drug_id").agg(F.min(seed)["family"].alias("family"))
    weight = floor((col("votes") - 1) * VOTE_SCALE / col("n_drugs")) + 1
    for _ in range(n_passes):
        diseases = _select_family_by_vote(
            attach(pairs, families, ["drug_id"]), "disease_id", lit(1)
        )
        drugs = _select_family_by_vote(
            attach(pairs, diseases, ["disease_id"]), "drug_id", weight
        )
        families = materialize(drugs.drop("votes"), "families")
    return families


def fit_repurposing(edges: DataFrame) -> RepurposingModel:
    """Fit drug families and their disease rankings on the indications in `edges`.

    A disease's score is the number of drugs in the family that treat it, plus a global popularity
    term. That term is below 1, so it only breaks ties.
    """
    indications = (
        edges.filter(col("relation") == INDICATION).select(*PAIR_KEY).distinct()
    )
    popularity = indications.groupBy("disease_id").agg(count("*").alias("n_drugs"))
    pairs = materialize(attach(indications, popularity, ["disease_id"]), "pairs")
    families = cluster_drugs(pairs)
    family_pairs = attach(pairs, families, ["drug_id"]).withColumn(
        "family", explode(array("family", lit(GLOBAL_FAMILY_ID)))
    )
    log_popularity = log1p(F.max("n_drugs"))
    score = count_if(col("family") != GLOBAL_FAMILY_ID) + log_popularity / (
        1 + log_popularity
    )
    scores = family_pairs.groupBy("family", "disease_id").agg(score.alias("score"))
    rankings = number_rows(scores, [desc("score"), "disease_id"], "place", ["family"])
    return RepurposingModel(families, rankings)


def recommend_diseases(
    model: RepurposingModel, edges: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` diseases for each drug in the model, excluding pairs already in `edges`.

    For a drug with n known pairs, the results are within the top n + k entries of its family
    ranking and the global ranking, so only those entries are joined.
    """
    known_pairs = edges.select(*PAIR_KEY).distinct()
    pair_counts = model.families.join(
        known_pairs.groupBy("drug_id").count(), "drug_id", "left"
    )
    max_rank = coalesce("count", lit(0)) + k - 1
    block_end = least(max_rank, col("block") + RANKS_PER_TASK - 1)
    lookup_keys = (
        pair_counts.withColumn(
            "block", explode(sequence(lit(0), max_rank, lit(RANKS_PER_TASK)))
        )
        .repartition("drug_id", "block")
        .withColumn(
            "family", explode(array_distinct(array("family", lit(GLOBAL_FAMILY_ID))))
        )
        .select(
            "drug_id", "family", explode(sequence("block", block_end)).alias("place")
        )
    )
    candidates = attach(lookup_keys, model.rankings, ["family", "place"], "inner")
    new_pairs = (
        candidates.groupBy(*PAIR_KEY)
        .agg(F.max("score").alias("score"))
        .join(known_pairs, PAIR_KEY, "left_anti")
    )
    ranked = top_k_per_key(new_pairs, ["drug_id"], [desc("score"), "disease_id"], k)
    return ranked.select("drug_id", "rank", "disease_id", "score")


def count_recommendation_hits(
    future_edges: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Count each method's recommendations and how many of them later became indications."""
    future_pairs = (
        future_edges.filter(col("relation") == INDICATION).select(*PAIR_KEY).distinct()
    )
    combined = union_tables(
        df.withColumn("method", lit(name)) for name, df in recommendations.items()
    )
    joined = combined.join(
        future_pairs.withColumn("found", lit(True)), PAIR_KEY, "left"
    )
    return joined.groupBy("method").agg(
        count("*").alias("n_suggested"), count("found").alias("n_found")
    )
