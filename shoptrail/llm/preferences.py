"""Format preference pairs as a shared prompt and two masked completions using Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.tables import Counted
from shoptrail.scratch import materialize

LOSS_MASK_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as opening, role, separator, text, closing and spacer; defaults to ChatML.

    The loss mask covers the text and closing of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    spacer: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = lit(self.opening), turn["role"], lit(self.separator)
            return concat(*header, turn["text"], lit(self.closing + self.spacer))

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the rendered turns' loss mask as zero-based, end-exclusive code point ranges.

        Offsets come from lengths rather than searches, so template markers in the text cannot
        shift them.
        """

        def accumulate_turn(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + length(turn["role"])
                + len(self.opening + self.separator)
            )
            end = start + length(turn["text"]) + len(self.closing)
            extended_mask = array_append(
                acc["mask"], struct(start.alias("start"), end.alias("end"))
            )
            mask = when(turn["role"] == self.trained_role, extended_mask).otherwise(
                acc["mask"]
            )
            return struct((end + len(self.spacer)).alias("length"), mask.alias("mask"))

        initial = struct(lit(0), array()).cast(
            f"struct<length: bigint, mask: {LOSS_MASK_SCHEMA}>"
        )
        return aggregate(turns, initial, accumulate_turn)["mask"]


def _align_turns(turns_df: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns and their ``common`` prefix length per pair and part."""

    def collect_sorted_turns(side: str) -> Column:
        turns = collect_set(when(col("side") == side, struct("turn", "role", "text")))
        return transform(sort_array(turns), lambda turn: turn.dropFields("turn")).alias(
            side
        )

    matches = zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_len = array_position(array_append(matches, False), False).cast("int") - 1
    return (
        turns_df.groupBy("pair", "part")
        .agg(*map(collect_sorted_turns, _SIDES))
        .withColumn("common", prefix_len)
    )


def _align_turns_across_parts(turns_df: DataFrame) -> DataFrame:
    """Apply ``_align_turns``, zeroing the common prefix after a pair's first divergent part."""
    multipart_pairs = Counted.of(turns_df.filter("part > 0").select("pair").distinct())
    if not multipart_pairs.count:
        return _align_turns(turns_df)
    parts_df = materialize(_align_turns(multipart_pairs.attach_to(turns_df, "semi")))
    differs = col("common") < greatest(*map(size, _SIDES))
    divergences = Counted.of(
        parts_df.filter(differs).groupBy("pair").agg(F.min("part").alias("fork"))
    )
    prefix_len = when(col("part") > col("fork"), 0).otherwise(col("common"))
    parts_df = (
        divergences.attach_to(parts_df, "left")
        .withColumn("common", prefix_len)
        .drop("fork")
    )
    return _align_turns(multipart_pairs.attach_to(turns_df, "anti")).unionByName(
        parts_df
    )


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build preference pairs from two DataFrames of ``pair_id, turn, role, text``.

    Shared turns must have the same turn numbers in both inputs. The longest prefix with matching
    roles and texts is rendered once as ``prompt``, with its turn count in ``prompt_turns``. The
    remaining turns become ``chosen`` and ``rejected``, with loss masks ``chosen_mask`` and
    ``rejected_mask``. ``trainable`` is true when both masks are non-empty.

    Each pair produces one row (``part`` 0) unless its turn numbers reach ``turns_per_part``.
    Longer pairs are split across rows so that no task holds an unbounded conversation; concatenate
    their texts in ``part`` order to reassemble them.

    Null text becomes an empty string, a null role becomes ``unknown``, null turns sort first, and
    a null ``pair_id`` is a valid key. Rows are deduplicated, and ties on turn number are broken by
    role and text. Identical sides go entirely into the prompt, and a missing side gives an empty
    prompt. Other columns are ignored.
    """
    chosen_df, rejected_df = (
        turns_df.select(
            # Wrap the ID in a struct to make the join key null-safe.
            struct("pair_id").alias("pair"),
            expr(f"greatest(turn, 0) div {turns_per_part:d}").alias("part"),
            lit(side).alias("side"),
            "turn",
            coalesce("role", lit("unknown")).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        for side, turns_df in zip(_SIDES, (chosen_df, rejected_df))
    )
    parts_df = _align_turns_across_parts(chosen_df.union(rejected_df))

    prefix_len = col("common")
    completions = {side: F.slice(side, prefix_len + 1, size(side)) for side in _SIDES}
    formatted_df = parts_df.select(
        "pair.pair_id",
        "part",
        prefix_len.alias("prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_len)).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
    )
    min_mask_size = least(size("chosen_mask"), size("rejected_mask"))
    return formatted_df.withColumn("trainable", min_mask_size > 0)
