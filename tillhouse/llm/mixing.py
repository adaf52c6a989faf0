"""Mix sources to target weights in Spark SQL using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected number of copies, e.g. 1.4. Independent Bernoulli
sampling of the fractional 0.4 would deviate from the target by an amount that grows with the source. Instead,
documents are paired and expected word mass is randomly transferred between them until one is rounded up or down.
This preserves each document's expectation and the pair's total. The unresolved document moves up an aggregation
tree until only one remains per source.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.llm.columns import quoted_col, restore_columns, set_aside
from tillhouse.llm.text import WORD_PATTERN
from tillhouse.operators.frames import union_all
from tillhouse.operators.ids import (
    MASK,
    WORD,
    build_id_masks,
    is_absent_from_mask,
    with_word_index,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_row_number
from tillhouse.sources.folders import materialize

DEFAULT_FAN_IN = 128


def word_count(text: str = "text") -> Column:
    return F.coalesce(
        F.regexp_count(quoted_col(text), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` by cycling through `pattern`, with sources in code point order and nulls last."""
    sources = with_row_number(
        docs.select(quoted_col(source).alias("source")).distinct(),
        [F.asc_nulls_last("source")],
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("position") - 1) % len(pattern)
    ]
    return sources.select(F.col("source").alias(source), weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
    fan_in: int = DEFAULT_FAN_IN,
) -> DataFrame:
    """Build a sampling plan for `apply_mix` with an integer number of `copies` for each document.

    A budget of `total_share` times the corpus size is allocated to sources in proportion to their `weight` in
    `weights`. Each target is capped at `max_repeats` times the source's size, and the excess is redistributed to
    the other sources. A source's sampled size differs from its target by at most half the size of one of its
    documents. `size` defaults to the word count.

    Returns one row per input row: id, source, `size`, `source_size`, `target`, `copies` and `taken`.
    Null is treated as a regular source, and null texts have size 0. Sources without a positive weight and documents
    of size 0 are never sampled. Rows with the same source and id, including nulls, are rounded as one document.
    Sampling is deterministic for a given seed, regardless of row order and partitioning.
    """
    if total_share < 0 or max_repeats < 1 or fan_in < 2:
        raise InvalidOptionError(
            "total_share can't be negative, max_repeats must be at least 1 and fan_in at least 2."
        )
    size = word_count() if size is None else F.greatest(size.cast("bigint"), F.lit(0))
    doc_sizes = materialize(
        docs.select(_sampling_key(doc_id, source).alias("unit"), size.alias("size"))
    )
    doc_sizes = doc_sizes.withColumn("origin", F.col("unit.origin"))
    source_targets = _compute_source_targets(
        doc_sizes, weights, source, total_share, max_repeats
    )

    doc_rates = lookup(doc_sizes, source_targets, "origin", spread_by="unit")
    max_source_rows = source_targets.agg(F.max("rows")).first()[0] or 1
    extra_copies = _sample_extra_copies(
        doc_rates, max_source_rows, seed, fan_in
    ).withColumn("extra", F.lit(1))
    plan = lookup(doc_rates, extra_copies, "unit", like=doc_sizes)
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return plan.select(
        F.col("unit.id").alias(doc_id),
        F.col("origin.source").alias(source),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Return each row, unchanged, as many times as the plan specifies.

    If the ids are unique integers, the plan is joined as bitmasks, which need up to 64 times fewer rows. This
    avoids shuffling the text as long as the masks are small enough to broadcast.
    """
    keyed_df = set_aside(
        docs, unit=_sampling_key(doc_id, source), id=quoted_col(doc_id)
    )
    keyed_plan = plan.select(
        _sampling_key(doc_id, source).alias("unit"),
        quoted_col(doc_id).alias("id"),
        "copies",
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    has_integer_ids = isinstance(keyed_df.schema["id"].dataType, IntegralType)
    if (
        has_integer_ids
        and keyed_df.agg(F.count("*") == F.count_distinct("id")).first()[0]
    ):
        masks = build_id_masks(
            keyed_plan.where("copies > 0").withColumn("copy", copy_number),
            "id",
            by=["copy"],
        )
        masks_by_word = materialize(
            masks.groupBy(WORD).agg(F.collect_list(MASK).alias("masks"))
        )
        joined_df = lookup(
            with_word_index(keyed_df, "id"),
            masks_by_word,
            WORD,
            spread_by="id",
            how="inner",
        )
        return restore_columns(
            joined_df.withColumn(MASK, F.explode("masks")).where(
                ~is_absent_from_mask("id")
            ),
            docs,
        )
    copy_counts = materialize(
        keyed_plan.where("copies > 0")
        .groupBy("unit")
        .agg(F.max("copies").alias("copies"))
    )
    return restore_columns(
        lookup(keyed_df, copy_counts, "unit", how="inner").withColumn(
            "copy", copy_number
        ),
        docs,
    )


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(quoted_col(source).alias("source"))


def _sampling_key(doc_id: str, source: str) -> Column:
    return F.struct(_source_key(source).alias("origin"), quoted_col(doc_id).alias("id"))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    source: str,
    total_share: float,
    max_repeats: int,
) -> DataFrame:
    """Return `rows`, `source_size`, `target` and `rate` (expected copies per document) for each `origin`."""
    source_weights = weights.groupBy(_source_key(source).alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources = materialize(source_totals.join(source_weights, "origin", "left"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_repeats

    # Water-filling: each iteration reallocates the remaining budget to uncapped sources, which may cap more of them.
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(cap.cast("double"), weight * size_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "origin", "rows", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sample_extra_copies(
    doc_rates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return each `unit` whose fractional sampling rate is rounded up to an extra copy.

    Each node of the aggregation tree holds about `fan_in` units, regardless of source size.
    """
    leaf = F.pmod(
        RowRandomGenerator(seed, "mix", F.col("unit")).bits("leaf"),
        F.ceil(F.col("rows") / fan_in),
    )
    unresolved_df = (
        doc_rates.where("size > 0 AND rate > floor(rate)")
        .groupBy("unit", leaf.alias("node"), (F.col("rate") % 1).alias("chance"))
        .agg(F.sum("size").cast("double").alias("size"))
        .select(
            "node",
            F.struct(
                "size", "unit", (F.col("size") * F.col("chance")).alias("mass")
            ).alias("holder"),
        )
    )
    selected_dfs, num_nodes = [], max_source_rows
    while not selected_dfs or num_nodes > 1:
        # Process large documents first: they need more pairings, and ending on a small one minimises rounding error.
        candidates = F.sort_array(F.collect_list("holder"), asc=False)
        grouped_df = unresolved_df.groupBy("holder.unit.origin", "node").agg(
            candidates.alias("entrants")
        )
        sample_result = _pivotal_sample(
            F.col("entrants"), seed, f"level {len(selected_dfs)}"
        )
        level_df = materialize(
            grouped_df.select(
                F.expr(f"node DIV {fan_in} AS node"), sample_result.alias("outcome")
            )
        )
        selected_dfs.append(level_df.select(F.explode("outcome.winners").alias("unit")))
        unresolved_df = level_df.select("node", "outcome.holder")
        num_nodes = math.ceil(num_nodes / fan_in)
    # The last unit of each source can't be paired, so round it to the nearest whole copy.
    return union_all(
        [
            *selected_dfs,
            unresolved_df.where("holder.mass >= holder.size / 2").select("holder.unit"),
        ]
    )


def _pivotal_sample(candidates: Column, seed: int, level: str) -> Column:
    """Run sequential pivotal sampling, returning the selected units (`winners`) and the residual unit (`holder`)."""

    def build_state(pivot: Column, mass: Column, selected: Column) -> Column:
        residual = F.struct(
            pivot["size"].alias("size"), pivot["unit"].alias("unit"), mass.alias("mass")
        )
        return F.struct(residual.alias("holder"), selected.alias("winners"))

    def round_pair(acc: Column, candidate: Column) -> Column:
        pivot, selected = acc["holder"], acc["winners"]
        total_mass = pivot["mass"] + candidate["mass"]

        def get_max_transfer(recipient: Column, donor: Column) -> Column:
            return F.least(recipient["size"] - recipient["mass"], donor["mass"])

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounded_up = build_state(
                donor,
                total_mass - recipient["size"],
                F.concat(selected, F.array(recipient["unit"])),
            )
            return F.when(total_mass >= recipient["size"], rounded_up).otherwise(
                build_state(recipient, total_mass, selected)
            )

        gain = get_max_transfer(pivot, candidate)
        loss = get_max_transfer(candidate, pivot)
        is_pivot_recipient = (
            RowRandomGenerator(seed, "mix", candidate["unit"]).fraction(level)
            * (gain + loss)
            < loss
        )
        return F.when(is_pivot_recipient, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    empty = F.slice(F.array(candidates[0]["unit"]), 1, 0)
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        build_state(candidates[0], candidates[0]["mass"], empty),
        round_pair,
    )
