"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.users`."""

from reelkin.plans.inputs_sql import (
    EVENTS,
    MESSAGES,
    MODEL,
    STORED_WATCHED,
    WATCHED_PAIRS,
    build_extended_watch_lists_sql,
    build_recommend_lists_sql,
    build_recommendations_sql,
    watched,
)

STATE_ENROL_VIEWERS = """
SELECT *, false AS seeded FROM watch_state
UNION ALL SELECT user_id, [], [], true FROM viewers ANTI JOIN watch_state USING (user_id)
"""

WATCH_LIST_MERGE = f"""
SELECT user_id, coalesce(e.movie_list, []) AS movie_list, recommend_list,
    coalesce(len(e.movie_list), 0) - coalesce(len(list_distinct(s.movie_list)), 0) AS n_added
FROM watch_state s LEFT JOIN {build_extended_watch_lists_sql(EVENTS, "watch_state")} e USING (user_id)
"""

ACTIVE_USER_LOOKUP = f"""
SELECT * FROM watch_state JOIN (SELECT user_id, count(*) AS n_messages FROM {MESSAGES} GROUP BY user_id) USING (user_id)
"""

RECOMMEND_LIST_REFRESH = f"""
WITH {MODEL}, seen AS {STORED_WATCHED}
SELECT user_id, movie_list, coalesce(ids, recommend_list) AS recommend_list,
    CASE WHEN ids IS NULL THEN 'kept' WHEN len(ids) = 0 THEN 'emptied' ELSE 'replaced' END AS outcome
FROM watch_state LEFT JOIN {build_recommend_lists_sql("seen")} USING (user_id)
"""

RECOMMEND_BACKFILL = f"WITH {MODEL}, seen AS {WATCHED_PAIRS} SELECT * FROM {build_recommendations_sql('seen')}"

STATE_AUDIT = f"""
WITH offered AS {watched(column="recommend_list")},
faults (user_id, fault, n) AS (
    SELECT user_id, 'not_viewer', 1 FROM watch_state ANTI JOIN viewers USING (user_id)
    UNION ALL SELECT user_id, 'null_list', (movie_list IS NULL)::INT + (recommend_list IS NULL)::INT FROM watch_state
    UNION ALL SELECT user_id, 'null_entry', count(*) - count(id) FROM (
        SELECT user_id, unnest(movie_list) AS id FROM watch_state
        UNION ALL SELECT user_id, unnest(recommend_list) FROM watch_state) GROUP BY user_id
    UNION ALL SELECT user_id, 'repeat_watched', count(id) - count(DISTINCT id)
        FROM (SELECT user_id, unnest(movie_list) AS id FROM watch_state) GROUP BY user_id
    UNION ALL SELECT user_id, 'recommends_watched', count(*)
        FROM offered JOIN {STORED_WATCHED} USING (user_id, movie_id) GROUP BY user_id
    UNION ALL SELECT user_id, 'recommends_unlisted', count(*)
        FROM offered ANTI JOIN movies USING (movie_id) GROUP BY user_id)
SELECT * FROM faults WHERE n > 0
"""
