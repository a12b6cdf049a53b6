"""DuckDB reference queries for :mod:`reelkin.plans.feeds`, evaluated over the whole feed as a single batch."""

from reelkin.plans.inputs_sql import (
    EVENTS,
    RATINGS_WITH_IDS,
    MESSAGES,
    MODEL,
    DEDUPLICATED_MEANS,
    PARSED_MESSAGES,
    build_extended_watch_lists_sql,
    build_pairs_sql,
)

_TIMELY_EVENTS = f"""(
    SELECT * FROM {EVENTS}
    WHERE rated_at BETWEEN floor(epoch(received_at)) - 86400 AND floor(epoch(received_at)) + 600)"""

LIVE_MESSAGE_PARSE = f"""
SELECT msg_id, accepted, CASE WHEN accepted THEN user_id END AS user_id,
    CASE WHEN accepted THEN movie_id END AS movie_id
FROM {PARSED_MESSAGES}
"""

STREAM_ARCHIVE = f"""
SELECT msg_id, user_id, movie_id, rating, rated_at,
    DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS received_date
FROM {MESSAGES}
"""

STREAM_FEED_HEALTH = f"""
SELECT batch_start, count(*) AS n_messages, count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (accepted AND v.user_id IS NULL) AS n_unknown,
    count(v.user_id) FILTER (accepted) AS n_applied, count(DISTINCT v.user_id) FILTER (accepted) AS n_users
FROM {PARSED_MESSAGES} m LEFT JOIN viewers v ON v.user_id = m.user_id GROUP BY batch_start
"""

STREAM_INSTANT_SIMILAR = f"""
WITH {MODEL}
SELECT msg_id, rank, user_id, m.movie_id, l.movie_id AS neighbour_id, title, rating_avg
FROM {MESSAGES} m JOIN links l ON l.popular_id = m.movie_id JOIN {DEDUPLICATED_MEANS} t ON t.movie_id = l.movie_id
WHERE l.movie_id <> l.popular_id
"""

STREAM_DROP_RETRIES = f"""
SELECT * FROM {EVENTS}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY received_at, event_id) = 1
"""

STREAM_WATCH_LIST_UPSERT = f"""
SELECT coalesce(s.user_id, e.user_id) AS user_id, coalesce(e.movie_list, []) AS movie_list, s.user_id IS NULL AS created
FROM watch_state s FULL JOIN {build_extended_watch_lists_sql(EVENTS, "watch_state")} e ON e.user_id = s.user_id
"""

STREAM_MOVIE_MEANS = """
SELECT movie_id, count(rating) AS n_rated, count(rating) FILTER (live) AS n_live, avg(rating) AS rating_avg
FROM (
    SELECT movie_id, rating, false AS live FROM ratings
    UNION ALL SELECT movie_id, rating, true FROM (SELECT DISTINCT * FROM live_ratings))
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

STREAM_NEWLY_POPULAR = f"""
SELECT movie_id, coalesce(n, 0) AS start_count, event_id, received_at
FROM {EVENTS} e LEFT JOIN (SELECT movie_id, count(*) AS n FROM {RATINGS_WITH_IDS} GROUP BY movie_id) c USING (movie_id)
QUALIFY start_count + row_number() OVER (PARTITION BY movie_id ORDER BY received_at, event_id) = 200
"""

STREAM_PAIR_COUNTS = f"SELECT * FROM {build_pairs_sql('(SELECT DISTINCT user_id, movie_id FROM live_ratings)', min_ratings=1)}"

STREAM_TRENDING_MOVIES = f"""
WITH counted AS (
    SELECT to_timestamp((floor(rated_at / 21600) - back) * 21600) AS window_start, movie_id,
        count(DISTINCT user_id) AS n_users
    FROM {_TIMELY_EVENTS}, range(4) r (back) GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, movie_id)::INT AS rank,
    movie_id, n_users
FROM counted QUALIFY rank <= 10
"""

STREAM_SESSIONS = f"""
WITH gaps AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800 AS opens FROM {_TIMELY_EVENTS}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_events,
    count(DISTINCT movie_id) AS n_movies
FROM numbered GROUP BY user_id, sitting
"""
