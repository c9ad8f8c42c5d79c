"""Deduplicate cumulative chat log snapshots and render the conversations for training.

Services often log the full conversation after every turn. Training on all of those snapshots would
repeat the early turns many times. Each turn therefore gets a rolling hash of the conversation
prefix ending at it, and a conversation is dropped if its final hash matches a proper prefix of
another.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    collect_set,
    concat,
    count,
    exists,
    expr,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from labelgraph.llm.histogram import KeyHistogram
from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import materialize, materialize_measured

PART_KEY_COLUMNS = ["conv_id", "part"]
HASH_COLUMNS = ["hash_a", "hash_b"]
OFFSET_COLUMNS = ["turn_offset", "text_offset"]
UNBOUNDED_PRECEDING = Window.unboundedPreceding
# The largest prime that fits in a long.
MODULUS = 2**63 - 25
TURNS_PER_PART = 1024
# Estimated per-turn overhead in a sort, excluding the text.
BYTES_PER_TURN = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters and role names used to render turns. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"
    asking_role: str = "user"

    def frame_length(self) -> int:
        """Return the number of delimiter characters that rendering adds to a turn."""
        return len(self.opening + self.separator + self.closing)

    def is_imitated_by(self, turn: Column) -> Column:
        """Check whether a turn contains text that would be parsed as a template delimiter."""
        checks = [(turn.role, self.separator)]
        checks += product(
            [turn.role, turn.text], [self.opening.strip(), self.closing.strip()]
        )
        return reduce(
            or_, (col.contains(marker) for col, marker in checks if marker), lit(False)
        )


def _place(message: Column) -> Column:
    """Build a turn's sort and deduplication key: its number, then two hashes of role and text."""
    hashes = (
        xxhash64(lit(name), message.role, message.text).alias(name)
        for name in HASH_COLUMNS
    )
    return struct(message.turn.alias("turn"), *hashes).alias("place")


def _assign_parts(
    indexed: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Add `part` to turns that have an `index`. Split points never depend on later turns."""
    strided = indexed.withColumn("stride", expr(f"index DIV {turns_per_part}"))
    first_prompt_index = F.min(
        when(F.col("said.role") == template.asking_role, F.col("index"))
    )
    by_stride = Window.partitionBy("conv_id").orderBy("stride")
    stride = F.col("stride")
    force_split = lag("question").over(by_stride).isNull()
    split_points = (
        strided.groupBy("conv_id", "stride")
        .agg(first_prompt_index.alias("question"))
        .withColumn(
            "cut",
            when(force_split, stride * turns_per_part).otherwise(F.col("question")),
        )
        .withColumn(
            "earlier_cuts",
            count("cut").over(by_stride.rowsBetween(UNBOUNDED_PRECEDING, -1)),
        )
    )
    part = F.col("earlier_cuts") - when(F.col("index") >= F.col("cut"), 0).otherwise(1)
    joined = attach(strided, split_points, ["conv_id", "stride"], "inner")
    return joined.select("conv_id", "said", part.alias("part"))


def _compute_part_offsets(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the turn and character offsets of each part within its conversation."""
    n_chars = F.sum(length("said.role") + length("said.text") + template.frame_length())
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(UNBOUNDED_PRECEDING, -1)
    )
    offsets = (F.sum(size).over(preceding) for size in (count("*"), n_chars))
    return (
        turns.groupBy(PART_KEY_COLUMNS)
        .agg(*offsets)
        .toDF(*PART_KEY_COLUMNS, *OFFSET_COLUMNS)
    )


def _split_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> list[DataFrame]:
    """Return the turns with a `part` column, and the part offsets for long conversations.

    Long conversations are ranked with a histogram sort, which spreads a conversation of any length
    across tasks, even if its turn numbers are all equal or null.
    """
    turn_counts = (
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    numbered = turn_counts.select(
        "conv_id", monotonically_increasing_id().alias("number")
    )
    long_convs, n_long = materialize_measured(
        numbered, "long-conversations", count("*")
    )
    unsplit_turns = turns.withColumn("part", lit(0).cast("long"))
    if n_long == 0:
        return [unsplit_turns, _compute_part_offsets(unsplit_turns.limit(0), template)]
    deduped = materialize(
        attach(turns, long_convs, ["conv_id"], "inner").distinct(), "long-turns"
    )
    turn_key = _place(F.col("said"))
    sort_keys = [F.col("number"), *(turn_key[name] for name in ("turn", *HASH_COLUMNS))]
    histogram = KeyHistogram(
        deduped, sort_keys, octet_length("said.text") + BYTES_PER_TURN
    )
    histogram.refine()
    ranked = materialize(
        histogram.exchange().select("row.conv_id", "row.said", "rank"), "ranked"
    )
    min_ranks = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    indexed = attach(ranked, min_ranks, ["conv_id"], "inner").selectExpr(
        "*", "rank - first AS index"
    )
    split_turns = materialize(_assign_parts(indexed, template, turns_per_part), "parts")
    short_conv_turns = attach(unsplit_turns, long_convs, ["conv_id"], "left_anti")
    return [
        split_turns.unionByName(short_conv_turns),
        _compute_part_offsets(split_turns, template),
    ]


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `index` within its part, `is_last` flag and conversation prefix hashes.

    Prefix hashes are running sums of hashes of each turn's content and position. Each part can
    therefore be summed independently, and only the part totals need to share a partition.
    """
    turn_keys = turns.groupBy(PART_KEY_COLUMNS).agg(
        collect_set(_place(F.col("said"))).alias("places")
    )
    turn_hashes = (
        xxhash64("part", "index", f"place.{name}").cast("decimal(20, 0)").alias(name)
        for name in HASH_COLUMNS
    )
    hashed = turn_keys.select(
        *PART_KEY_COLUMNS, posexplode(sort_array("places")).alias("index", "place")
    )
    hashed = hashed.select(*PART_KEY_COLUMNS, "index", *turn_hashes)
    by_part = Window.partitionBy("conv_id").orderBy("part")
    frame_start = Window.unboundedPreceding
    preceding_totals = (
        hashed.groupBy(PART_KEY_COLUMNS)
        .agg(
            F.max("index").alias("end"),
            *(F.sum(name).alias(name) for name in HASH_COLUMNS),
        )
        .select(
            *PART_KEY_COLUMNS,
            when(lead("part").over(by_part).isNull(), F.col("end")).alias("end"),
            *(
                F.sum(n).over(by_part.rowsBetween(frame_start, -1)).alias(f"{n}_before")
                for n in HASH_COLUMNS
            ),
        )
    )
    running_window = (
        Window.partitionBy(PART_KEY_COLUMNS)
        .orderBy("index")
        .rowsBetween(frame_start, 0)
    )

    def compute_prefix_hash(name: str) -> Column:
        total = coalesce(f"{name}_before", lit(0)) + F.sum(name).over(running_window)
        return pmod(total, lit(MODULUS)).cast("long").alias(name)

    is_last = F.col("index").eqNullSafe(F.col("end")).alias("is_last")
    return hashed.join(preceding_totals, PART_KEY_COLUMNS).select(
        *PART_KEY_COLUMNS, "index", is_last, *map(compute_prefix_hash, HASH_COLUMNS)
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Find the distinct conversations that are not a proper prefix of another.

    Returns one row per part, with `conv_id, part, n_copies, n_parts`.
    """
    proper_prefixes = prefixes.filter("NOT is_last").select(HASH_COLUMNS).distinct()
    return (
        prefixes.filter("is_last")
        .groupBy(HASH_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in PART_KEY_COLUMNS),
            count("*").alias("n_copies"),
        )
        .join(proper_prefixes, HASH_COLUMNS, "left_anti")
        .withColumn("n_parts", F.col("part") + 1)
        .selectExpr(
            "conv_id", "explode(sequence(0, part)) AS part", "n_copies", "n_parts"
        )
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    """Render sorted turns into `text` and `trained_spans` columns."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit(template.separator))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(render_header(turn))
        end = start + length(render_body(turn))
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, appended).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans"))
    text = array_join(
        transform(turns, lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return [
        text.alias("text"),
        aggregate(turns, initial, accumulate_spans).spans.alias("trained_spans"),
    ]


def format_chats(
    chat_logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in `chat_logs` (`conv_id, turn, role, text`).

    Returns `conv_id, part, n_turns, n_copies, text, trained_spans, holds_markers, n_parts,
    turn_offset, text_offset`. Conversations that are a proper prefix of another are dropped, and
    among `n_copies` identical conversations the smallest id is kept. Turns are compared by role,
    text and order, not by turn number. Spans are zero-based character offsets within the row and
    cover the trained role's text and closing delimiter. Texts are never modified: `holds_markers`
    flags rows whose turns contain template delimiters and so cannot be parsed back into turns.

    To limit task memory, conversations longer than `turns_per_part` turns are split into `n_parts`
    rows. Concatenating their texts in `part` order gives the full text, and the offsets mark where
    each part starts. A new part starts at the asking role's first turn in each subsequent block of
    `turns_per_part` turns. A split is forced elsewhere only after a block with no such turn.

    Rows with a null `conv_id` are dropped, and duplicate rows count once. A null text is treated
    as empty and a null role as the template's `unknown_role`. Null turn numbers sort first, and
    ties are broken by hash. Empty input produces empty output, and other columns are ignored.
    """
    role = coalesce("role", lit(template.unknown_role))
    text = coalesce("text", lit(""))
    turn = F.col("turn").cast("long")
    message = struct(turn.alias("turn"), role.alias("role"), text.alias("text"))
    messages = chat_logs.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", message.alias("said")
    )
    turns, offsets = _split_conversations(messages, template, turns_per_part)
    prefixes = materialize(_compute_prefix_hashes(turns), "prefixes")
    keyed_turns = transform(
        collect_set("said"), lambda m: struct(_place(m), m.alias("said"))
    )
    # Aggregate the turns together with the retained part keys to shuffle the texts only once.
    metadata_aggs = (
        F.max(name).alias(name) for name in ("n_copies", "n_parts", *OFFSET_COLUMNS)
    )
    parts = (
        union_tables([turns, _find_maximal_conversations(prefixes), offsets])
        .groupBy(PART_KEY_COLUMNS)
        .agg(sort_array(keyed_turns).said.alias("turns"), *metadata_aggs)
    )
    return parts.filter("n_copies IS NOT NULL").select(
        *PART_KEY_COLUMNS,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        *_render_turns(F.col("turns"), template),
        exists("turns", template.is_imitated_by).alias("holds_markers"),
        "n_parts",
        *(coalesce(name, lit(0)).alias(name) for name in OFFSET_COLUMNS),
    )
