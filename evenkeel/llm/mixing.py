"""Mix the sources of a corpus to target weights, with built-in functions only.

Capped water-filling turns weights into a number of words for each source. A source that is to be
seen 1.4 times then gives all its documents once, and once more a seeded choice of them that holds
0.4 of its words. The choice is by running total, not by coin flips, so small sources come close to
their targets too.

Only sizes are shuffled, and no task sees all of a source. Whether a document is chosen follows from
its own hash and one row per source, so the texts need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    array_repeat,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from evenkeel.functions.columns import (
    named,
    coalesce_zero,
    ratio_or_zero,
    sum_or_zero,
    unique_column_name,
)
from evenkeel.operators.timeline import Timeline, running_sum
from evenkeel.workspace import ScratchSpace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source's running total is taken in 2**10 stretches of its seeded order.
_RANGE_BUCKET_BITS = 10

# How many of the documents next in order may fill the gap that the first too large one leaves.
_RESERVE_SIZE = 64


@dataclass(frozen=True)
class Mixture:
    """How often each document is taken.

    Attributes:
        sources: One row per ``source`` with its ``source_size``, ``target`` and ``whole_epochs``.
            Documents are taken once more if they draw at most ``last_draw`` or one of
            ``extra_draws``.
    """

    sources: DataFrame
    seed: int

    def report(self, sizes: DataFrame) -> DataFrame:
        """``document_sizes`` with their source's figures, ``taken`` words and ``repetitions``."""
        rows, plan, repetitions = self._planned(sizes)
        return rows.select(
            "doc_id",
            "size",
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (repetitions * col("size")).alias("taken"),
            repetitions.alias("repetitions"),
            "source",
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """The mix itself: each row of ``documents``, unchanged, as often as it is taken."""
        rows, _, repetitions = self._planned(documents)
        copies = explode(array_repeat(lit(0), repetitions.cast("int")))
        repeated = rows.withColumn(unique_column_name("copy", rows.columns), copies)
        return repeated.select(*map(named, documents.columns))

    def _planned(self, rows: DataFrame) -> tuple[DataFrame, Column, Column]:
        name = unique_column_name("plan", rows.columns)
        plan, draw = col(name), _draw(self.seed)
        plans = self.sources.select(struct("*").alias(name))
        joined = rows.join(plans, col("source").eqNullSafe(plan["source"]))
        once_more = (draw <= plan["last_draw"]) | array_contains(
            plan["extra_draws"], draw
        )
        return joined, plan, plan["whole_epochs"] + when(once_more, 1).otherwise(0)


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """A stored table of ``doc_id``, ``source`` and ``size``: the words of the text, 0 for null."""
    size = coalesce_zero(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    return materialize(
        documents.select("doc_id", "source", size.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal out the weights of ``cycle`` in turn to the sources by code point, null last."""
    sources = sizes.select("source").distinct()
    sources = sources.withColumns({"corpus": lit(0), "unnamed": col("source").isNull()})
    ordered = Timeline.of(
        materialize(sources, "sources"), ["corpus"], ["unnamed", "source"]
    )
    ranked = ordered.before(rank=running_sum(lit(1))).rows
    weight = lit([float(weight) for weight in cycle])[
        (coalesce_zero("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    scale: float,
    max_epochs: float,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``scale`` times the words in ``sizes``, the result of ``document_sizes``.

    ``weights`` has ``source`` and ``weight``. Null is a source like any other. One without a
    positive weight, or without words, gives nothing. If all sources reach ``max_epochs``, the mix
    stays smaller than asked. Rows of a source that share an id, null included, are taken equally
    often. The same seed gives the same mix whatever the partitioning.
    """
    if scale < 0 or max_epochs <= 0:
        raise ValueError("scale must not be negative and max_epochs must be positive")
    with ScratchSpace(sizes.sparkSession, "mixing") as scratch:
        parts = sizes.select("source", "size").unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        sources = parts.groupBy("source").agg(
            sum_or_zero("size").alias("source_size"),
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        sources = _allocate_targets(scratch.store(sources), scale, max_epochs)
        epochs = floor(ratio_or_zero(col("target"), col("source_size")))
        quota = col("target") - epochs * col("source_size")
        sources = sources.withColumns({"whole_epochs": epochs, "quota": quota})
        chosen = _fill_quotas(sizes, sources.select("source", "quota"), seed, scratch)
        return Mixture(
            materialize(_join_on_source(sources, chosen, "left"), "mixture"), seed
        )


def _allocate_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Share the budget by weight, clamp, and share the excess anew until no source is above."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = weight * level >= cap
        words, clamped, free_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(cap, is_clamped),
            sum_or_zero(weight, ~is_clamped),
        ).first()
        raised = (scale * words - clamped) / free_weight if free_weight else level
        if raised <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = raised


def _fill_quotas(
    sizes: DataFrame, quotas: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Per source, the draws of documents that together come close to its quota.

    Documents are taken in seeded order while they fit. The gap is then filled from the reserve.
    """
    quotas = quotas.where(col("quota") > 0)
    lots = sizes.groupBy("source", _draw(seed).alias("draw")).agg(
        F.sum("size").alias("size")
    )
    lots = scratch.store(_with_running_totals(scratch.store(lots), quotas, scratch))

    fits = col("words_through") <= col("quota")
    prefixes = lots.groupBy("source").agg(
        F.max(when(fits, col("draw"))).alias("last_draw"),
        count_if(fits).alias("fitting"),
        (F.max("quota") - sum_or_zero("size", fits)).alias("gap"),
    )
    prefixes = scratch.store(prefixes)
    place = col("rank") - col("fitting")
    reserves = (
        _join_on_source(lots, prefixes, "inner")
        .where(place.between(1, _RESERVE_SIZE))
        .groupBy("source", "gap")
        .agg(array_sort(collect_list(struct("draw", "size"))).alias("reserve"))
    )
    extras = reserves.select(
        "source", _top_up_from_reserve(col("reserve"), col("gap")).alias("extra_draws")
    )
    return _join_on_source(prefixes.select("source", "last_draw"), extras, "left")


def _with_running_totals(
    lots: DataFrame, quotas: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``quota``, ``rank`` and ``words_through``, summed stretch by stretch."""
    lots = lots.withColumn("stretch", shiftright("draw", 64 - _RANGE_BUCKET_BITS))
    earlier = Window.partitionBy("source").orderBy("stretch")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        lots.groupBy("source", "stretch")
        .agg(F.sum("size").alias("words"), count("*").alias("lots"))
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(earlier))
                for name in ("words", "lots")
            }
        )
    )
    carried = scratch.store(_join_on_source(carried, quotas, "inner"))
    within = Window.partitionBy("source", "stretch").orderBy("draw")
    totals = {
        "words_through": col("words") + F.sum("size").over(within),
        "rank": col("lots") + row_number().over(within),
    }
    return (
        _join_on_source(lots, carried, "inner", "stretch")
        .withColumns(totals)
        .drop("words", "lots")
    )


def _top_up_from_reserve(reserve: Column, gap: Column) -> Column:
    """The draws of the reserve that still fit, in order, and of one more if that comes closer."""

    def state(gap: Column, draws: Column) -> Column:
        return struct(gap.alias("gap"), draws.alias("draws"))

    def take_if(condition: Column, so_far: Column, lot: Column) -> Column:
        taken = state(
            so_far["gap"] - lot["size"], array_append(so_far["draws"], lot["draw"])
        )
        return when(condition, taken).otherwise(so_far)

    def finish(so_far: Column) -> Column:
        left = F.filter(
            reserve, lambda lot: ~array_contains(so_far["draws"], lot["draw"])
        )
        by_size = transform(left, lambda lot: struct(lot["size"], lot.alias("lot")))
        smallest = array_min(by_size)["lot"]
        return take_if(smallest["size"] < 2 * so_far["gap"], so_far, smallest)["draws"]

    return aggregate(
        reserve,
        state(gap, array().cast("array<bigint>")),
        lambda so_far, lot: take_if(lot["size"] <= so_far["gap"], so_far, lot),
        finish,
    )


def _draw(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _join_on_source(
    rows: DataFrame, other: DataFrame, how: str, *more_keys: str
) -> DataFrame:
    """Join on ``source``, with null equal to null."""
    keys = {key: f"other_{key}" for key in ("source", *more_keys)}
    same = [col(key).eqNullSafe(col(renamed)) for key, renamed in keys.items()]
    return rows.join(other.withColumnsRenamed(keys), same, how).drop(*keys.values())
