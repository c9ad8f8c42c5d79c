"""Count and score the links between two vocabularies' token ids in aligned texts.

In a linked pair, one token is a suffix of the other. Regardless of corpus size, the number of
distinct links is therefore bounded by the total bytes in both vocabularies, times the few ids that
share a token string. Link counts are partially aggregated before the shuffle, then broadcast.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    shiftright,
)

from labelgraph.llm import arrays
from labelgraph.llm.frames import unpack_row, pack_row
from labelgraph.runtime import materialize

# A link is packed into one integer: B's id in the low ID_BITS bits and A's id in the high bits.
ID_BITS = 32
# Separators in a serialized group: between ids on one side, after A's last id, after B's last id.
SEPARATORS = ",|;"
SUMMARY_SCHEMA = (
    "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
)


def _hash_alignment_groups(
    ids: list[np.ndarray], ends: list[np.ndarray], text_offsets: np.ndarray
) -> list[str]:
    """Serialize and hash each text's alignment groups, given both sides' ids and group ends."""
    a_sizes, b_sizes = (np.diff(side, prepend=0) for side in ends)
    is_b = np.repeat(
        np.tile([False, True], len(a_sizes)), np.ravel([a_sizes, b_sizes], "F")
    )
    n_ids = max(side.max(initial=0) for side in ids) + 1
    codes = np.empty(len(is_b), np.int32)
    codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = ids
    last_indices = ends[0] + ends[1] - 1
    codes[last_indices - b_sizes] += n_ids
    codes[last_indices] += 2 * n_ids
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    entries = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, s, "") for s in SEPARATORS]
    )
    serialized = pc.binary_join(arrays.lists(entries.take(codes), text_offsets), "")
    lines = (line.as_buffer() for line in serialized)
    return [
        hashlib.sha256(line[:-1]).hexdigest() if line.size else "" for line in lines
    ]


def _summarize_alignments(alignments: pa.StructArray) -> pa.StructArray:
    groups, group_offsets = arrays.flatten_lists(alignments.field("groups"))
    ids, ends, offsets = [], [], []
    for side in "ab":
        side_ids, side_offsets = arrays.flatten_lists(alignments.field(f"{side}_ids"))
        ids.append(side_ids.to_numpy())
        ends.append(
            groups.field(side).to_numpy()
            + side_offsets[:-1].repeat(np.diff(group_offsets))
        )
        offsets.append(side_offsets)
    links = ids[0][ends[0] - 1].astype(np.int64) << ID_BITS | ids[1][ends[1] - 1]
    columns = {
        "n_a": np.diff(offsets[0]),
        "n_b": np.diff(offsets[1]),
        "n_groups": np.diff(group_offsets),
        "groups_sha256": _hash_alignment_groups(ids, ends, offsets[0] + offsets[1]),
        "links": arrays.lists(links, group_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def summary(alignment: Column) -> Column:
    """Summarize an alignment as `n_a, n_b, n_groups, groups_sha256, links`.

    Each link pairs a group's last A id with its last B id. The digest covers the ids serialized as
    `a1,a2|b1;a3|b2,b3`, and is empty if there are no tokens. When applied directly to the output of
    `align_tokens`, this runs in the same worker, which avoids transferring the ids.
    """
    return arrow_udf(
        lambda alignments: _summarize_alignments(alignments), SUMMARY_SCHEMA
    )(alignment)


def count_links(links_df: DataFrame) -> DataFrame:
    """Return `a_id`, `b_id` and `count` for each distinct `link` in the `links` column.

    `best` flags the most frequent link for each B id, including ties.
    """
    counts = links_df.select(explode("links").alias("link")).groupBy("link").count()
    a_id = shiftright("link", ID_BITS)
    b_id = col("link") % 2**ID_BITS
    is_best = col("count") == F.max("count").over(Window.partitionBy(b_id))
    id_cols = a_id.alias("a_id"), b_id.alias("b_id")
    return counts.select("link", *id_cols, "count", is_best.alias("best"))


def score_links(links_df: DataFrame) -> DataFrame:
    """Score each row's `links` by their frequency across all rows.

    Adds `n_links`, `n_best` (the number of links flagged `best`) and `count_sum` (the sum of the
    global counts of all the row's links). Null or empty `links` give zeros. All rows are kept, and
    duplicates count once per occurrence. An empty input gives an empty result. Existing columns
    with the added names are replaced.
    """
    with_row_ids = links_df.select(
        pack_row(), monotonically_increasing_id().alias("number")
    )
    materialized = materialize(with_row_ids, "token-links")
    counts = broadcast(count_links(materialized.select("row.links")))
    aggs = {
        "n_links": count("*"),
        "n_best": count_if("best"),
        "count_sum": F.sum("count"),
    }
    scores = (
        materialized.select("number", explode("row.links").alias("link"))
        .join(counts, "link")
        .groupBy("number")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return unpack_row(
        materialized.join(scores, "number", "left").fillna(0, list(aggs)), *aggs
    )
