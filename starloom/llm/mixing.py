"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SEED = 8
# Documents of a source are counted in this many ranges of their draws (a power of two).
RANGE_BITS = 14


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(*values: Column, seed: int = SEED) -> Column:
    """A seeded number from 0 to 2^63 - 1 that depends on the values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 1)


def fill_targets(sources: DataFrame, budget: Column, most_epochs: float) -> DataFrame:
    """`sources` (`source`, `weight`, `source_size`) with the `target` size of each.

    The budget is shared by weight. A source whose share exceeds `most_epochs`
    times its size stops there, and its excess goes to the others by weight,
    until none is above. That fixed point is found directly: in the order of
    cap per unit of weight, sources are full up to the first one that the rest
    of the budget can't fill. The window sees one row per source.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = sources.withColumn("level", (budget - before) / weights_left)
    full = F.col("level") * F.col("weight") >= cap
    level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.when(full, cap).otherwise(level * F.col("weight"))).drop("level")


def plan_repeats(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source is taken: `source`, `source_size`, `target`,
    `whole_repeats`, and the draws of documents taken once more: all up to
    `last_draw`, and `single_draw`.

    `sized` holds `source`, `size` and `draw` of every document. Sizes are first
    added up by ranges of draws; only documents of the one range in which the
    target is reached are then put in order.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select("source", "source_size", "target", whole.cast("int").alias("whole_repeats"))
    plan = materialize(plan.withColumn("rest", F.col("target") - F.col("whole_repeats") * F.col("source_size")), "mix-targets")
    place = F.shiftright("draw", 63 - RANGE_BITS)
    ranges = sized.groupBy("source", place.alias("place")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size")
    ranges = ranges.withColumn("before", before).alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    reached = ranges.where("before < rest and before + size >= rest")
    reached = materialize(reached.select("p.source", "place", F.col("rest") - F.col("before"), ).toDF("source", "place", "rest"), "mix-ranges")
    last = sized.withColumn("place", place).alias("s").join(
        reached.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.place") == F.col("r.place"))
    )
    taken = F.sum("size").over(Window.partitionBy("r.source").orderBy("draw"))
    last = last.select("r.source", "r.place", "draw", "rest", "size", taken.alias("taken"))
    inside = F.col("taken") <= F.col("rest")
    below = F.shiftleft(F.min("place").cast("long"), 63 - RANGE_BITS) - 1
    border = last.groupBy("source").agg(
        F.coalesce(F.max(F.when(inside, F.col("draw"))), below).alias("last_draw"),
        (F.min("rest") - F.coalesce(F.max(F.when(inside, F.col("taken"))), F.lit(0))).alias("gap"),
    )
    border = materialize(border, "mix-borders")
    # What is still missing is made up by the one other document that fits it best.
    others = sized.alias("s").join(border.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")))
    miss = F.abs(F.col("size") - F.col("gap"))
    fits = (F.col("draw") > F.col("last_draw")) & (miss < F.col("gap"))
    best = others.where(fits).groupBy("b.source").agg(F.min_by("draw", F.struct(miss, "draw")).alias("single_draw"))
    return (
        plan.alias("p")
        .join(border.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")), "left")
        .join(best.alias("o"), F.col("p.source").eqNullSafe(F.col("o.source")), "left")
        .select(
            "p.source", "source_size", "target", "whole_repeats",
            F.coalesce("last_draw", F.lit(-1)).alias("last_draw"), F.coalesce("single_draw", F.lit(-1)).alias("single_draw"),
        )
    )


def size_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`id`, `source`, `size` in words and seeded `draw` of every document, written once."""
    return materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"), draw(F.col(id_col), F.col(text_col)).alias("draw"),
        ),
        "document-sizes",
    )


def plan_mix(sized: DataFrame, weigh: Callable[[DataFrame], DataFrame], budget_share: float, most_epochs: float) -> DataFrame:
    """The plan of `plan_repeats` for a mix of `budget_share` times all words
    that takes no source more than `most_epochs` times.

    `weigh` turns the table of sources (`source`, `source_size`) into one that
    also has their `weight`, above zero. Whole documents are taken, so a
    source's words come near its target. Which ones go in
    once more depends on seed, id and text alone; rows that agree in both go in
    alike. Null sources form one source, null texts have no words.
    """
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget_share))
    targets = fill_targets(weigh(sources).withColumn("budget", budget), F.col("budget"), most_epochs)
    return materialize(plan_repeats(sized, targets), "mix-plan")


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """`rows` (with `source` and `draw`) and their source's plan, with the number
    of times the mix takes each: `repeats`."""
    chosen = (F.col("draw") <= F.col("last_draw")) | (F.col("draw") == F.col("single_draw"))
    once_more = F.when(chosen, 1).otherwise(0)
    joined = rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select("d.*", "source_size", "target", (F.col("whole_repeats") + once_more).alias("repeats"))


def mix_documents(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], budget_share: float, most_epochs: float,
                  id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it."""
    plan = plan_mix(size_documents(docs, id_col, source_col, text_col), weigh, budget_share, most_epochs)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).alias("source"), draw(F.col(id_col), F.col(text_col)).alias("draw")
    )
    taken = with_repeats(rows, plan).where("repeats > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("doc.*")


def cycle_weights(weights: list[int]) -> Callable[[DataFrame], DataFrame]:
    """Weights for `plan_mix`: sources in code-point order, null last, take these in turn."""

    def weigh(sources: DataFrame) -> DataFrame:
        number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        cycle = F.array(*map(F.lit, weights))
        return sources.withColumn("weight", F.element_at(cycle, (number - 1) % len(weights) + 1))

    return weigh
