"""Mix a corpus to target weights that are given along a tree, such as domain, language, source.

A token budget flows down the tree. A branch that cannot fill its share passes the shortage to its
siblings, and only what all of them together cannot fill goes to the siblings of an ancestor. Each
leaf then reads its documents in seeded epochs until it has its tokens. Only built-in expressions
are used.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from settlekit.llm.expressions import split_words
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import interim_storage, materialize

# The end of a leaf's last epoch is found by its first byte, its second byte, and then the rest.
SAMPLING_HASH_SHIFTS = (63, 55, 47, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree: its column, and the weights of that column's values among siblings."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")

    def weight_of(self, value: Column) -> Column:
        listed = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*listed, lit(float(self.other_weight)))


@dataclass(frozen=True)
class Mixture:
    """The tree, the budget as a multiple of the corpus's tokens, and the most uses of a text."""

    levels: Sequence[MixtureLevel]
    budget_ratio: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each `parent`'s `purse` among its children by `weight`, up to their `capacity`.

    Children fill up in order of capacity per weight, so one ordered pass finds the full ones.
    Rounding running sums makes the others' whole-token budgets add up to exactly what is left.
    """
    capacity = col("capacity")
    weight = col("weight")
    purse = col("purse")
    siblings = Window.partitionBy("parent")
    in_order = siblings.orderBy(capacity / weight, "path")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    on_offer = purse - F.sum(capacity).over(so_far) + capacity
    contenders = F.sum(weight).over(siblings) - F.sum(weight).over(so_far) + weight
    is_full = col("is_full")
    left = purse - F.sum(when(is_full, capacity).otherwise(0)).over(siblings)
    portion = try_divide("open_weight", F.max("open_weight").over(siblings))
    share = col("handed_out") - lag("handed_out", 1, 0).over(in_order)
    return (
        children.withColumn("is_full", capacity * contenders <= on_offer * weight)
        .withColumn(
            "open_weight", F.sum(when(is_full, 0.0).otherwise(weight)).over(so_far)
        )
        .withColumn("handed_out", floor(left * portion))
        .select("path", least(when(~is_full, share), capacity).alias("budget"))
    )


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add its `budget` to each leaf that has one, given every leaf's `path` and `tokens`."""
    path = col("path")
    total = round((leaves.agg(F.sum("tokens")).first()[0] or 0) * mixture.budget_ratio)
    weights = [
        level.weight_of(path[depth]) for depth, level in enumerate(mixture.levels)
    ]
    usable = leaves.filter(least(col("tokens"), *weights) > 0)

    budgets = None
    for depth, weight in enumerate(weights):
        children = (
            usable.groupBy(F.slice(path, 1, depth + 1).alias("path"))
            .agg((F.sum("tokens") * mixture.max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice(path, 1, depth), "weight": weight})
        )
        if budgets is None:
            children = children.withColumn("purse", lit(total).cast("long"))
        else:
            children = children.join(budgets.toDF("parent", "purse"), "parent")
        budgets = _allocate_budget(children)
    return usable.join(budgets, "path")


def _sampling_hash(seed: int) -> Column:
    """A document's place in the epoch that follows its leaf's `whole_epochs`."""
    return shiftrightunsigned(xxhash64(lit(seed), "whole_epochs", "identity"), 1)


def _refine_cutoff(
    sized: DataFrame, seed: int, ends: DataFrame, shifts: tuple[int, int]
) -> DataFrame:
    """Given leading bits of the draw at which each leaf has its `missing` tokens, find more bits.

    Tokens are summed by slices of the draws, so even a huge leaf is never sorted in one task.
    """
    known, wanted = shifts
    tokens = col("tokens")
    missing = col("missing")
    before = F.sum(tokens).over(Window.partitionBy("path").orderBy("end")) - tokens
    return (
        lookup(sized, ends, "path", "inner")
        .filter(shiftright(_sampling_hash(seed), known) == col("end"))
        .groupBy(
            "path",
            "whole_epochs",
            missing,
            shiftright(_sampling_hash(seed), wanted).alias("end"),
        )
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("missing", missing - before)
        .filter(missing.between(1, tokens))
        .drop("tokens")
    )


def _build_sampling_plan(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Per leaf: its `whole_epochs`, and the draw at which the epoch after them has its `end`."""
    with interim_storage(sized.sparkSession) as store:
        sized = store(sized)
        leaves = store(sized.groupBy("path").agg(F.sum("n_tokens").alias("tokens")))
        epochs = store(
            compute_leaf_budgets(leaves, mixture).selectExpr(
                "path",
                "budget div tokens AS whole_epochs",
                "budget % tokens AS missing",
            )
        )
        ends = functools.reduce(
            functools.partial(_refine_cutoff, sized, mixture.seed),
            zip(SAMPLING_HASH_SHIFTS, SAMPLING_HASH_SHIFTS[1:], strict=False),
            epochs.filter("missing > 0").withColumn("end", lit(0)),
        )
        return materialize(
            epochs.drop("missing").join(ends.select("path", "end"), "path", "left")
        )


def mix_sources(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """A row for each use of a document: its columns, its `n_tokens` and the `epoch`, from 0.

    `tokens` defaults to the number of words. A leaf takes the shortest run of whole documents
    that reaches its budget, so a long text is never cut and a leaf overshoots by less than one
    document. If the whole corpus is too small, every document is used `max_epochs` times.

    Documents without tokens, such as null or empty texts, and branches of weight 0 are left out.
    A null in a level's column is a branch of its own, with `other_weight`. Rows equal in `doc_id`
    and text are taken or left together; a null id is an id like any other. Other columns pass
    through, but `n_tokens` and `epoch` are replaced. No rows give no rows.
    """
    tokens = size(split_words(col("text"))) if tokens is None else tokens
    sized = documents.select(
        struct("*").alias("document"),
        array(*[col(level.column).cast("string") for level in mixture.levels]).alias(
            "path"
        ),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    plan = _build_sampling_plan(sized.drop("document"), mixture)
    in_last_epoch = when(_sampling_hash(mixture.seed) <= col("end"), 1).otherwise(0)
    uses = when(col("n_tokens") > 0, col("whole_epochs") + in_last_epoch)
    epochs = when(uses > 0, sequence(lit(0), uses.cast("int") - 1))
    used = lookup(sized, plan, "path", "inner").withColumn("epoch", explode(epochs))
    whole = used.document.withField("n_tokens", used.n_tokens).withField(
        "epoch", used.epoch
    )
    return used.select(whole.alias("document")).select("document.*")
