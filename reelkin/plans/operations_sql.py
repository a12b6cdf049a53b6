"""Stateless DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.operations`."""

from reelkin.plans.inputs_sql import (
    IDS_NOT_NULL,
    MESSAGES,
    RATINGS_WITH_LIVE_EVENTS,
    links,
    build_means_sql,
    model,
    build_recommendations_sql,
)
from reelkin.plans.live_sql import LIVE_MODEL_SWAP

USER_ERASURE = f"""
SELECT 'similar' AS table_name, popular_id AS id,
    list({{'movie_id': movie_id, 'n_common': n_common, 'jaccard': jaccard}} ORDER BY rank) AS neighbours,
    NULL::BIGINT[] AS movie_list, NULL::BIGINT[] AS recommend_list
FROM {links("(SELECT * FROM ratings r ANTI JOIN erasure_requests USING (user_id))")} GROUP BY popular_id
UNION ALL
SELECT 'recommend', user_id, NULL, movie_list, recommend_list
FROM watch_state s ANTI JOIN erasure_requests USING (user_id)
"""

OUTSIDE_STORE_SYNC = f"""
SELECT 'movies' AS table_name, movie_id AS id, title, rating_avg,
    NULL::STRUCT(movie_id BIGINT, jaccard DOUBLE)[] AS neighbours,
    NULL::BIGINT[] AS movie_list, NULL::BIGINT[] AS recommend_list
FROM {build_means_sql(RATINGS_WITH_LIVE_EVENTS)}
UNION ALL
SELECT 'similar', popular_id, NULL, NULL, list({{'movie_id': movie_id, 'jaccard': jaccard}} ORDER BY rank), NULL, NULL
FROM {links(RATINGS_WITH_LIVE_EVENTS)} GROUP BY popular_id
UNION ALL
SELECT 'recommend', user_id, NULL, NULL, NULL, movie_list, recommend_list FROM ({LIVE_MODEL_SWAP})
"""


def _build_model_metrics_sql(model_name: str, ratings: str) -> str:
    """Build a subquery for one model's evaluation metrics. Requires the ``seen`` and ``targets`` CTEs."""
    return f"""(
    WITH {model(ratings)}, offered AS MATERIALIZED {build_recommendations_sql("seen")}
    SELECT '{model_name}' AS model, (SELECT count(DISTINCT popular_id) FROM links) AS n_sources,
        (SELECT count(DISTINCT user_id) FROM targets) AS n_users,
        (SELECT count(DISTINCT user_id) FROM targets t SEMI JOIN offered USING (user_id)) AS n_served,
        (SELECT count(*) FROM targets t SEMI JOIN offered USING (user_id, movie_id)) AS n_hits)"""


MODEL_RELEASE_GATE = f"""
WITH seen AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM {RATINGS_WITH_LIVE_EVENTS} WHERE {IDS_NOT_NULL}),
targets AS MATERIALIZED (
    SELECT user_id, movie_id FROM {MESSAGES} m SEMI JOIN seen USING (user_id) EXCEPT SELECT * FROM seen),
judged AS MATERIALIZED ({_build_model_metrics_sql("old", "ratings")} UNION ALL {_build_model_metrics_sql("new", RATINGS_WITH_LIVE_EVENTS)})
SELECT *, (model = 'new') = (
    SELECT n_sources > 0 AND n_hits = (SELECT max(n_hits) FROM judged) FROM judged WHERE model = 'new') AS published
FROM judged
"""
