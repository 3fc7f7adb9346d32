"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

Neither the documents of a source nor the list of sources has to fit in one task. A null source is treated as its own
source, and a null text has size 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.llm.texts import WORD_PATTERN
from rateio.plans.ordering import with_row_number, with_running_total
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words and `text_hash`, materialized so texts are read once."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    sizes = docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    return materialize(sizes, "sizes")


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, with sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    numbered = with_row_number(
        sources, "number", keys=[], order=[F.asc_nulls_last("source")]
    )
    index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), index).alias("weight"),
    )


def allocate_targets(
    sizes: DataFrame, weights: DataFrame, *, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each `source` with its `source_size` and its `target` word count in the mix.

    The budget, `budget_share` times the total word count, is allocated in proportion to `weight`. Each source is capped
    at `max_epochs` times its size, and the excess is redistributed until no source exceeds its cap. Duplicate weights
    for a source are summed, and a source without a positive weight gets a target of 0. If every source is capped, the
    mix is smaller than the budget.
    """
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(
            weights.select("source", F.col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL"),
        "sources",
    )
    cap = F.col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, None
    while True:
        is_clamped = F.col("weight") * level > cap
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            (
                F.sum("source_size") * float(budget_share)
                - F.sum(F.when(is_clamped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_clamped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.weight:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = max(level, totals.words / totals.weight)
        n_clamped = totals.n_clamped


def plan_mix(sizes: DataFrame, targets: DataFrame, *, seed: int = 0) -> DataFrame:
    """Add `source_size`, `target`, `copies` and `taken` (words contributed) to the output of `measure_documents`.

    Each document gets one copy per full epoch of its source. For the fractional epoch, documents are sampled in seeded
    order while doing so moves the source closer to its target, so the error is at most half a document. The result is
    independent of partitioning. Duplicate rows count as separate documents; a source with no words gets no copies.
    """
    keyed = sizes.withColumns(
        {
            "key": _source_join_key(),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
        }
    )
    cumulative = with_running_total(
        keyed, "size", "reached", keys=["key"], order=["draw", "doc_id", "text_hash"]
    )
    joined = skew_join(
        cumulative,
        targets.select(_source_join_key().alias("key"), "source_size", "target"),
        ["key"],
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("reached") - F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = full_epochs + is_sampled.cast("long")
    return joined.select(
        *sizes.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of `docs`, unchanged, the number of times specified in `plan`.

    Rows with the same `doc_id`, `source` and `text` are indistinguishable, so one of them is used for all their copies.
    """
    copies = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("key"), "copies"
    )
    join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    return (
        docs.select(join_key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(copies.filter("copies > 0"), "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
