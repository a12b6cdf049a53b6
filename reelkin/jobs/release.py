"""Retraining with validation: publish a candidate only if it scores no worse than the current model on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr

from reelkin.jobs.training import train
from reelkin.operators.lookups import distinct_values
from reelkin.operators.ratings import PAIR, get_watched_pairs
from reelkin.operators.recommend import recommend
from reelkin.settings import DEFAULT_RULES, LIST_LENGTH, SimilarityRules
from reelkin.sources.models import Model, ModelStore
from reelkin.sources.store import Table
from reelkin.workspace import (
    materialize_lookup_table,
    materialize,
    scratch_space,
    run_concurrently,
    repartition_for_fanout,
)

COMPARISON_SCHEMA = "model string, n_sources bigint, n_users bigint, n_served bigint, n_hits bigint, published boolean"


def release_if_no_worse(
    ratings: DataFrame,
    movies: DataFrame,
    holdout_views: DataFrame,
    store_path: str,
    rules: SimilarityRules = DEFAULT_RULES,
    k: int = LIST_LENGTH,
    name: str | None = None,
) -> DataFrame:
    """Train a model in ``<store_path>/candidate``, compare it with the current model, and publish it if it passes.

    Both models recommend from the watch history in ``ratings``. The targets are the movies those users first watched
    in ``holdout_views``, which neither model sees. The candidate passes if it has any neighbours and at least as many
    hits. Returns one row each for ``old`` and ``new``, as written to ``<store_path>/releases``.
    """
    spark = ratings.sparkSession
    model_store = ModelStore(spark, store_path)
    baseline = model_store.current()
    with scratch_space(spark):
        candidate, (watched, targets) = run_concurrently(
            spark,
            lambda: train(ratings, movies, f"{store_path}/candidate", rules, name),
            lambda: _build_holdout(ratings, holdout_views),
        )
        baseline_metrics, candidate_metrics = run_concurrently(
            spark,
            lambda: _evaluate_model(baseline, watched, targets, k),
            lambda: _evaluate_model(candidate, watched, targets, k),
        )
    should_publish = (
        candidate_metrics["n_sources"] > 0
        and candidate_metrics["n_hits"] >= baseline_metrics["n_hits"]
    )
    if should_publish:
        model_store.publish(candidate.movies, candidate.similar, candidate.name)
    rows = [
        ("old", *baseline_metrics.values(), not should_publish),
        ("new", *candidate_metrics.values(), should_publish),
    ]
    return Table(spark, f"{store_path}/releases", COMPARISON_SCHEMA).overwrite(
        spark.createDataFrame(rows, COMPARISON_SCHEMA), candidate.name
    )


def _build_holdout(
    ratings: DataFrame, holdout_views: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the prior watch history and evaluation targets of users active in the holdout period."""
    holdout_pairs = materialize(get_watched_pairs(holdout_views))
    watched = materialize(
        get_watched_pairs(
            ratings.join(
                distinct_values(holdout_pairs, "user_id"), "user_id", "left_semi"
            )
        )
    )
    known_user_pairs = holdout_pairs.join(
        distinct_values(watched, "user_id"), "user_id", "left_semi"
    )
    return watched, materialize(known_user_pairs.join(watched, PAIR, "left_anti"))


def _evaluate_model(
    model: Model, watched: DataFrame, targets: DataFrame, k: int
) -> dict[str, int]:
    recommendations = recommend(
        repartition_for_fanout(watched, "user_id"), model.links, model.movies, k
    )
    recommended_ids = materialize_lookup_table(
        recommendations.groupBy("user_id").agg(
            collect_set("movie_id").alias("offered")
        ),
        k + 1,
    )
    counts = (
        targets.join(recommended_ids, "user_id", "left")
        .groupBy("user_id")
        .agg(
            count("offered").alias("served"),
            expr("count_if(array_contains(offered, movie_id)) AS hits"),
        )
        .selectExpr(
            "count(*) AS n_users",
            "count_if(served > 0) AS n_served",
            "zeroifnull(sum(hits)) AS n_hits",
        )
    )
    return {"n_sources": model.similar.count(), **counts.first().asDict()}
