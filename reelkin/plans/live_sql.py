"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.live`, run over the full log as a single batch."""

from reelkin.plans.inputs_sql import (
    CSV_MOVIES,
    CSV_RATINGS,
    MESSAGES,
    MODEL,
    RATINGS_WITH_LIVE_EVENTS,
    build_extended_watch_lists_sql,
    build_recommend_lists_sql,
    model,
    build_recommendations_sql,
    watched,
)

_ON_SECOND_DAY = "received_at >= TIMESTAMPTZ '2024-01-16 00:00:00+00'"


def _build_seeded_run_sql(condition: str = "true", tables: str = MODEL) -> str:
    """Build a subquery for each viewer's ``(user_id, movie_list, ids)`` from messages matching ``condition``."""
    return f"""(
    WITH {tables}, events AS (SELECT * FROM {MESSAGES} WHERE {condition}),
    lists AS MATERIALIZED {build_extended_watch_lists_sql("events")}, seen AS {watched("lists")}
    SELECT user_id, coalesce(movie_list, []) AS movie_list, ids
    FROM viewers LEFT JOIN lists USING (user_id) LEFT JOIN {build_recommend_lists_sql("seen")} USING (user_id))"""


LIVE_RECOMMENDATION_JOB = f"SELECT user_id, movie_list, coalesce(ids, []) AS recommend_list FROM {_build_seeded_run_sql()}"

LIVE_RESTART_RESEED = f"""
SELECT user_id, movie_list, coalesce(ids, []) AS recommend_list FROM {_build_seeded_run_sql(_ON_SECOND_DAY)}
"""

LIVE_RESTART_RESUME = f"""
WITH {MODEL}, events AS MATERIALIZED {MESSAGES},
lists AS MATERIALIZED (SELECT * FROM {build_extended_watch_lists_sql("events", "watch_state")} e SEMI JOIN events USING (user_id)),
seen AS {watched("lists")}
SELECT user_id, coalesce(l.movie_list, s.movie_list) AS movie_list, coalesce(ids, recommend_list) AS recommend_list
FROM watch_state s LEFT JOIN lists l USING (user_id) LEFT JOIN {build_recommend_lists_sql("seen")} USING (user_id)
"""

LIVE_MODEL_SWAP = f"""
WITH compared AS (
    SELECT user_id, n.movie_list, o.ids AS old_ids,
        CASE WHEN user_id IN (SELECT user_id FROM {MESSAGES} WHERE {_ON_SECOND_DAY}) THEN n.ids END AS new_ids
    FROM {_build_seeded_run_sql(f"NOT {_ON_SECOND_DAY}")} o JOIN {_build_seeded_run_sql(tables=model(RATINGS_WITH_LIVE_EVENTS))} n USING (user_id))
SELECT user_id, movie_list, coalesce(new_ids, old_ids, []) AS recommend_list,
    CASE WHEN new_ids IS NOT NULL THEN 'new' WHEN old_ids IS NOT NULL THEN 'old' END AS model
FROM compared
"""

TRAIN_THEN_SERVE = f"""
WITH {model(CSV_RATINGS, CSV_MOVIES)},
seen AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM {MESSAGES} m SEMI JOIN viewers USING (user_id))
SELECT * FROM {build_recommendations_sql("seen")}
"""
