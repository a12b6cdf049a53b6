"""Mix sources to target weights using systematic sampling, entirely in Spark SQL.

Each document's expected copy count is ``target / source_size``. A running total of these counts, shifted by one
random offset per source, gives each document an interval, and the document is sampled once for each integer in
that interval. Its copy count is therefore the expected count rounded up or down. Documents are ordered by size,
which keeps a source's sampled word count from missing the target by more than its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelkin.llm.corpus import uniform_hash
from reelkin.operators.ranking import with_rank, with_running_totals
from reelkin.workspace import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    release,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3

# Decimal sums are exact, so rounding error can't give a document an extra copy.
COPIES_TYPE = "decimal(18, 12)"

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. The ``None`` key matches documents with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights can't be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [asc_nulls_last("source")])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count in the mix, as ``(doc_id, size, source_size, target, taken, copies, source)``.

    Sizes are word counts. ``weight_fn`` adds a ``weight`` column to ``(source, source_size)``, and ``fraction`` of
    all words is allocated by weight. Targets are capped at ``max_epochs`` times the source size, and any excess is
    redistributed to other sources where possible. The plan is deterministic for a seed, regardless of partitioning.

    Null is treated as a separate source. Null texts and texts without words have size 0 and are never sampled. Size
    ties are broken by id. Each row is a separate document, even if its id is null or duplicated.
    """
    # Materialized row ids act as a tiebreaker, so the prefix sums' range partitions can split a run of equal rows.
    row_id = monotonically_increasing_id().alias("number")
    doc_sizes = materialize(docs.select("doc_id", "source", _size("text"), row_id))
    sources = weight_fn(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(sources, fraction, max_epochs).withColumnRenamed(
        "source", "named"
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    doc_rates = doc_sizes.join(targets, expr("source <=> named")).withColumn(
        "expected", rate.cast(COPIES_TYPE)
    )
    order = ["size", "doc_id", "number"]
    cumulative = with_running_totals(
        doc_rates.drop("named"), order, ["source"], reached="expected"
    )
    release(doc_sizes)
    end = col("reached") + uniform_hash("source", seed).cast(COPIES_TYPE)
    copies = (floor(end) - floor(end - col("expected"))).cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its planned copy count, preserving all columns.

    Rows with the same id, source and size split their copies evenly, with the remainder assigned by row hash.
    """
    by_id = plan.groupBy("doc_id").agg(
        F.max("copies").alias("copies"), expr("min(copies) < max(copies) AS uneven")
    )
    sampled_ids, metrics = materialize_with_metrics(
        by_id.filter("copies > 0"), n_ids=count("*"), uneven=bool_or("uneven")
    )
    rows = docs.select(struct("*").alias("row"))
    joined = rows.join(
        broadcast_if_small(sampled_ids, metrics["n_ids"], 3),
        expr("row.doc_id <=> doc_id"),
    )
    row_copies = joined.filter("NOT uneven").select("row", "copies")
    if metrics["uneven"]:
        uneven_ids = sampled_ids.filter("uneven").selectExpr("doc_id AS uneven_id")
        row_copies = row_copies.union(
            _allocate_copies(
                joined.filter("uneven"),
                plan.join(uneven_ids, expr("doc_id <=> uneven_id")),
            )
        )
    return row_copies.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _size(text_col: str) -> Column:
    return (
        zeroifnull(regexp_count(text_col, lit(WORD_PATTERN))).cast("long").alias("size")
    )


def _allocate_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``(row, copies)`` for sampled rows whose id is not a unique join key into the plan."""
    grouped_plan = plan.groupBy(struct("doc_id", "source", "size").alias("kind"))
    totals = materialize(
        grouped_plan.agg(F.sum("copies").alias("total"), count("*").alias("n_rows"))
    )
    numbered = materialize(
        rows.select(
            "row",
            struct("row.doc_id", "row.source", _size("row.text")).alias("kind"),
            xxhash64(col("row").cast("string")).alias("mark"),
            monotonically_increasing_id().alias("number"),
        )
    )
    ranked = with_running_totals(
        numbered.drop("row"), ["mark", "number"], ["kind"], place=lit(1)
    )
    allocations = ranked.join(totals, "kind").selectExpr(
        "number", "(total + n_rows - place) div n_rows AS copies"
    )
    return numbered.join(
        materialize_lookup_table(allocations.filter("copies > 0")), "number"
    ).select("row", "copies")


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute ``(source, source_size, target)`` by water-filling, iterating until no more sources reach their cap."""
    sources, metrics = materialize_with_metrics(
        sources,
        words=zeroifnull(F.sum("source_size")),
        n_rows=count("*"),
        name_bytes=zeroifnull(F.max(octet_length("source"))),
    )
    cap = col("source_size") * float(max_epochs)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        state = sources.agg(
            count_if(is_capped).alias("n_full"),
            zeroifnull(F.sum(when(is_capped, col("source_size")))).alias("full_words"),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 15)")))
            .cast("double")
            .alias("open_weight"),
        ).first()
        if state["n_full"] <= n_capped or not state["open_weight"]:
            break
        words_per_weight = (
            fraction * metrics["words"] - max_epochs * state["full_words"]
        ) / state["open_weight"]
        n_capped = state["n_full"]
    targets = sources.select(
        "source",
        "source_size",
        least(col("weight") * words_per_weight, cap).alias("target"),
    )
    return broadcast_if_small(
        targets, metrics["n_rows"], 3 + metrics["name_bytes"] // 8
    )
