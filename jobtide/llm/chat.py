"""Format conversations for training with a declarative template, validating role order with a state machine."""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    replace,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from jobtide.llm.batches import Batches, map_batches
from jobtide.llm.columns import valid_utf8_text
from jobtide.operators.bounded import split_by_keys
from jobtide.operators.ranks import with_running_total
from jobtide.operators.skew import join_skewed
from jobtide.session import get_shuffle_partitions
from jobtide.workspace import materialize

HEADER, BODY, FOOTER = range(3)
# Rows with the same conversation, turn and role are split across tasks above this count.
TIES_PER_TASK = 1_024
_DIGESTS_PER_BATCH = 10_000


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, allowed role transitions and the roles included in the training loss.

    A turn is rendered as `turn_start`, the role, `role_end`, the text and `turn_end`. The state
    machine's state is the previous turn's role: `first_roles` are the transitions from the start
    state, `next_roles` are the remaining transitions, and `last_roles` are the accepting states.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_strings: Sequence[str] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        codes = self._codes(in_role=True)[1:]
        if any(
            self.escape_mark in text or re.match(r"\d*(;|\Z)", text)
            for text, _ in codes
        ):
            raise ValueError(
                "A control string may neither hold the escape mark nor start like the end of a code"
            )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """`text` with the escape mark and each control string replaced by the mark, a number and `;`."""
        for literal, code in self._codes(in_role):
            text = replace(text, lit(literal), lit(code))
        return text

    def unescape(self, text: Column, in_role: bool = False) -> Column:
        """Restore text that was encoded by `escape`."""
        for literal, code in reversed(self._codes(in_role)):
            text = replace(text, lit(code), lit(literal))
        return text

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return the reason `role` is invalid in `state`, or null if it is valid. The start state is null."""
        allowed = when(state.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        known_roles = sorted(
            {*self.first_roles, *self.next_roles}.union(*self.next_roles.values())
        )
        return (
            when(~role.isin(known_roles), "unknown_role")
            .when(~allowed.otherwise(False), "out_of_order")
            .when(is_last & ~role.isin(*self.last_roles), "unfinished")
        )

    def _codes(self, in_role: bool) -> list[tuple[str, str]]:
        reserved = [self.escape_mark, *self.control_strings, *[self.role_end] * in_role]
        return [
            (literal, f"{self.escape_mark}{index};")
            for index, literal in enumerate(reserved)
        ]


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each input row (`conv_id`, `turn`, `role`, `text`) as three text segments.

    Each segment has `conv_id`, the turn's zero-based `position`, `part` (`HEADER`, `BODY`, `FOOTER`),
    `text`, `loss` and the turn's `violation`. An out-of-order turn is flagged but still formatted,
    and validation continues from its role.

    Validation uses only roles and turn numbers, and never collects a conversation into one task. A
    valid turn whose number equals its position is formatted without a shuffle. Any number of rows
    may share a turn number or be exact duplicates.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are separate
    turns. A null text or role is treated as empty, text is never truncated, and rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    role = make_valid_utf8(coalesce("role", lit(""))).alias("role")
    keyed_turns = turns.select(
        struct("conv_id", isnull("turn").alias("last"), "turn", role).alias("slot"),
        valid_utf8_text(),
    )

    role = col("slot.role")
    is_trained = role.isin(*template.trained_roles)
    header = concat(
        lit(template.turn_start),
        template.escape(role, in_role=True),
        lit(template.role_end),
    )
    segments = array(
        _build_segment(HEADER, header, lit(False)),
        _build_segment(BODY, template.escape(col("text")), is_trained),
        _build_segment(
            FOOTER, lit(template.turn_end), is_trained & lit(template.train_turn_end)
        ),
    )
    return _validate_turn_order(keyed_turns, template).select(
        "slot.conv_id", "position", inline(segments), "violation"
    )


def _validate_turn_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add `position` and `violation` to each turn. Validation state is materialized only for irregular slots."""
    role = col("slot.role")
    turn_number = col("slot.turn").try_cast("long")
    position = col("before") + col("tie")
    state = when(col("tie") > 0, role).otherwise(col("state"))
    violation = template.violation(state, role, position == col("total") - 1)
    is_regular = (
        (col("count") == 1) & position.eqNullSafe(turn_number) & violation.isNull()
    )
    irregular_slots = materialize(
        _slots(turns).withColumn("tie", lit(0)).filter(~is_regular).drop("tie", "place")
    )

    regular_turns, turns_to_check = split_by_keys(turns, irregular_slots, "slot")
    ranked_turns = _rank_ties(turns_to_check, irregular_slots)
    return regular_turns.select(
        "slot", "text", turn_number.alias("position"), lit(None).alias("violation")
    ).union(
        ranked_turns.select(
            "slot",
            "text",
            coalesce(position, turn_number),
            when(isnotnull("before"), violation),
        )
    )


def _rank_ties(turns: DataFrame, slots: DataFrame) -> DataFrame:
    """Left join `turns` to `slots` and add `tie`, the zero-based row number within a slot, ordered by text."""

    def rank_with_window(df: DataFrame) -> DataFrame:
        tie_rank = row_number().over(Window.partitionBy("slot").orderBy("text")) - 1
        return df.join(slots, "slot", "left").withColumn("tie", tie_rank)

    skewed_slots = slots.filter(col("count") > TIES_PER_TASK)
    if skewed_slots.isEmpty():
        return rank_with_window(turns)
    unskewed_turns, skewed_turns = split_by_keys(turns, skewed_slots, "slot")
    return rank_with_window(unskewed_turns).unionByName(
        _rank_skewed_ties(skewed_turns, slots)
    )


def _rank_skewed_ties(turns: DataFrame, slots: DataFrame) -> DataFrame:
    """Rank ties in skewed slots: count duplicates, rank them across partitions, then re-expand them in blocks."""
    ranked = with_running_total(
        turns.groupBy("slot", "text").count(), ["slot"], ["text"], col("count")
    )
    last_rank = col("before") + col("count") - 1
    block_start = explode(sequence("before", last_rank, lit(TIES_PER_TASK)))
    blocks = ranked.select(
        "slot", "text", block_start.alias("first"), last_rank.alias("last")
    )
    return (
        join_skewed(blocks, slots, ["slot"], ["first"], "left")
        .repartition(get_shuffle_partitions(turns.sparkSession), "slot", "first")
        .withColumn(
            "tie",
            explode(sequence("first", least("last", col("first") + TIES_PER_TASK - 1))),
        )
        .drop("first", "last")
    )


def _build_segment(part: int, text: Column, loss: Column) -> Column:
    return struct(lit(part).alias("part"), text.alias("text"), loss.alias("loss"))


def _slots(turns: DataFrame) -> DataFrame:
    """Aggregate turns by slot (conversation, turn number and role).

    Each slot has its row `count`, the number of turns `before` it, the conversation's `total` and
    the preceding role as `state`.
    """
    slot_counts = turns.groupBy("slot").count().select("*", "slot.conv_id")
    slots = with_running_total(slot_counts, ["conv_id"], ["slot"], col("count"))

    def build_join_key(position: Column) -> Column:
        return struct("conv_id", position.alias("position")).alias("place")

    previous_roles = slots.select(
        build_join_key(col("before") + col("count")), col("slot.role").alias("state")
    )
    return slots.select(
        "slot", "count", "before", "total", build_join_key(col("before"))
    ).join(previous_roles, "place", "left")


def compute_chat_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of formatted conversations for comparison with their source or another copy.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each role and text, each followed
    by a newline; `loss_chars` and `loss_sha256` over the unescaped text under the loss mask;
    `formatted_chars`; and `n_violations`. Hashing is order-dependent, so segments are streamed in order.
    """
    text = col("text")
    is_header = col("part") == HEADER
    delimiter_length = len(template.turn_start) + len(template.role_end)
    role = template.unescape(
        substring(text, len(template.turn_start) + 1, length(text) - delimiter_length),
        in_role=True,
    )
    unescaped = when(is_header, role).otherwise(template.unescape(text))
    sorted_segments = (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "part")
        .select(
            col("conv_id").cast("long"),
            "part",
            "loss",
            unescaped,
            length(text),
            isnotnull("violation"),
        )
        .toDF("conv_id", "part", "loss", "plain", "chars", "violates")
    )
    metrics_schema = (
        "loss_chars long, loss_sha256 string, formatted_chars long, n_violations long"
    )
    return map_batches(
        sorted_segments,
        _digest_batches,
        f"conv_id long, n_turns long, turns_sha256 string, {metrics_schema}",
    )


def _digest_batches(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        _digest_conversation(conv_id, segments)
        for conv_id, segments in groupby(rows, lambda row: row[0])
    )
    for chunk in batched(digests, _DIGESTS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(list(chunk))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, segments: Iterable[tuple]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for _, part, loss, unescaped, n_chars, has_violation in segments:
        formatted_chars += n_chars
        if part == FOOTER:
            n_turns += 1
            n_violations += has_violation
        else:
            turns_hash.update(unescaped.encode() + b"\n")
        if loss:
            loss_hash.update(unescaped.encode())
            loss_chars += len(unescaped)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_violations": n_violations,
    }
