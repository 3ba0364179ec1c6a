"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

A source with sampling rate r contributes floor(r) copies of every document, plus one extra copy with
probability r - floor(r). Sampling the extra copies independently would miss the target by many
documents. Instead, documents with fractional rates are paired, and as much expected word count as
possible is transferred from one to the other, in a random direction that preserves both inclusion
probabilities. Each step resolves one document, carries the other forward and preserves their total
expected word count. The implementation uses only column expressions.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from jobtide.llm.columns import document_key, text_or_empty
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.ranks import with_running_total
from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize

MAX_REPEATS = 3
# A node of the reduction tree has 2**FAN_IN_BITS children.
FAN_IN_BITS = 6
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cycling_weights(weights: Sequence[float]) -> Column:
    """Return a `build_mix_plan` weight column that assigns `weights` round-robin.

    Sources are ordered by code point, nulls last.
    """
    return lit(list(weights))[(col("place") % len(weights)).cast("int")]


def named_weights(weights: Mapping[str, float], default: float = 0) -> Column:
    """Return a `build_mix_plan` weight column that looks up weights by source name."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def build_mix_plan(
    documents: DataFrame, weight: Column, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Compute how many `copies` of each row are needed to reach each source's target word count.

    The corpus word count is allocated to sources by `weight`, capped at `max_repeats` times each
    source's size. The excess is redistributed by weight among the uncapped sources. Returns one row
    per input row with `unit`, `doc_id`, `size` in words, the source's `source_size` and `target`, and
    `copies`. Each source is within half a sampling unit of its target. The plan is deterministic for
    the same rows and `seed`, regardless of partitioning.

    Null is treated as a separate source. Null or blank texts have size 0 and get no copies. Rows with
    the same id, text and source form one sampling unit and each get the same number of copies; ids may
    be null. Ties are broken by hash. Other columns are ignored, and empty input gives empty output.
    """
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    sizes_df = materialize(
        documents.select(_sampling_unit().alias("unit"), word_count.alias("size"))
    ).select("*", "unit.origin")
    source_aggs = F.sum("size").alias("source_size"), count("*").alias("rows")
    sources_df = materialize(sizes_df.groupBy("origin").agg(*source_aggs))

    rate = coalesce(try_divide("target", "source_size"), lit(0))
    targets_df = join_skewed(
        sizes_df,
        _compute_source_targets(sources_df, weight, max_repeats),
        ["origin"],
        ["unit"],
    )
    rates_df = materialize(
        targets_df.drop("origin").withColumn(
            "rate", when(col("size") > 0, rate).otherwise(0)
        )
    )

    fractional_df = (
        rates_df.filter("rate % 1 > 0")
        .groupBy("unit", "rate")
        .agg(F.sum("size").alias("words"))
    )
    max_source_rows = sources_df.agg(F.max("rows")).first()[0] or 1
    extra_df = _sample_extra_copies(
        fractional_df, max(1, math.ceil(math.log2(max_source_rows) / FAN_IN_BITS)), seed
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    plan_df = rates_df.join(extra_df.withColumn("extra", lit(1)), "unit", "left")
    return plan_df.select(
        "unit",
        "unit.key.doc_id",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame, weight: Column, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Replicate each row according to `build_mix_plan`, preserving all columns."""
    plan_df = build_mix_plan(documents, weight, max_repeats, seed)
    copies_df = broadcast_if_small(
        plan_df.filter("copies > 0").select("unit", "copies").distinct()
    )
    sampled_df = documents.select(
        _sampling_unit().alias("unit"), struct("*").alias("row")
    ).join(copies_df, "unit")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_unit() -> Column:
    source_key = struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("source")
    )
    return struct(source_key.alias("origin"), document_key().alias("key"))


def _compute_source_targets(
    sources_df: DataFrame, weight: Column, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets min(cap, weight * scale) for a common scale.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order gives a lower
    bound on the scale, and the correct prefix gives the exact value, so the scale is their maximum.
    """
    ranked_df = with_running_total(sources_df, [], ["origin"], lit(1)).selectExpr(
        "*", "origin.source", "before as place"
    )
    weighted_df = ranked_df.select(
        "origin", "source_size", weight.cast("double").alias("weight")
    )
    cap = max_repeats * col("source_size")
    saturation_df = weighted_df.withColumn(
        "fills_at", coalesce(try_divide(cap, "weight"), lit(math.inf))
    )

    sort_keys = ["fills_at", "origin"]
    running_size_df = with_running_total(
        saturation_df, [], sort_keys, col("source_size")
    )
    remaining_df = running_size_df.select(
        *saturation_df.columns,
        (col("total") - max_repeats * col("before")).alias("spare")
    )
    running_weight_df = materialize(
        with_running_total(remaining_df, [], sort_keys, col("weight"))
    )
    candidate_scale = when(
        col("weight") > 0, try_divide("spare", col("total") - col("before"))
    )
    scale = running_weight_df.agg(F.max(candidate_scale)).first()[0] or 0.0
    return running_weight_df.select(
        "origin", "source_size", least(cap, scale * col("weight")).alias("target")
    )


def _sample_extra_copies(
    fractional_df: DataFrame, tree_depth: int, seed: int
) -> DataFrame:
    """Sample the units that get an extra copy, using one reduction tree per source.

    Units are assigned to tree nodes by hash to keep each node small.
    """
    unit_hash = shiftrightunsigned(xxhash64("unit", lit(seed)), 1)
    mass = col("rate") % 1 * col("words")
    pending_df = fractional_df.select(
        struct("words", unit_hash.alias("lot"), "unit", mass.alias("mass")).alias(
            "held"
        )
    )
    selected_dfs = []
    for level in reversed(range(tree_depth)):
        node_id = shiftright("held.lot", 63 - FAN_IN_BITS * level)
        # Pair the largest units first so that the unresolved unit tends to be small.
        candidates = sort_array(collect_list("held"), asc=False).alias("entrants")
        initial_state = struct(
            col("entrants")[0].alias("held"),
            F.slice("entrants.unit", 1, 0).alias("won"),
        )
        final_state = aggregate(
            F.slice("entrants", 2, size("entrants")),
            initial_state,
            partial(_pivotal_step, level),
        )
        nodes_df = pending_df.groupBy("held.unit.origin", node_id).agg(candidates)
        pending_df = materialize(nodes_df.select(final_state.alias("outcome"))).select(
            "outcome.*"
        )
        selected_dfs.append(pending_df.select(explode("won").alias("unit")))
    return reduce(DataFrame.union, selected_dfs).union(
        pending_df.filter("2 * held.mass >= held.words").select("held.unit")
    )


def _pivotal_step(level: int, state: Column, entrant: Column) -> Column:
    """Apply one pivotal step to the pending unit `held` and `entrant`, accumulating selected units in `won`."""
    pending = state["held"]
    total_mass = pending["mass"] + entrant["mass"]
    max_mass = least(pending["words"], total_mass)
    min_mass = total_mass - least(entrant["words"], total_mass)
    uniform_draw = (
        shiftrightunsigned(xxhash64(pending["lot"], entrant["lot"], lit(level)), 11)
        / 2.0**53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = donor.withField(
            "mass", total_mass - recipient["words"]
        ), array_append(state["won"], recipient["unit"])
        donor_rejected = recipient.withField("mass", total_mass), state["won"]
        selected_state, rejected_state = (
            struct(unit.alias("held"), selected.alias("won"))
            for unit, selected in (recipient_selected, donor_rejected)
        )
        return when(total_mass >= recipient["words"], selected_state).otherwise(
            rejected_state
        )

    pending_is_recipient = (
        uniform_draw * (max_mass - min_mass) < pending["mass"] - min_mass
    )
    return when(pending_is_recipient, transfer_mass(pending, entrant)).otherwise(
        transfer_mass(entrant, pending)
    )
