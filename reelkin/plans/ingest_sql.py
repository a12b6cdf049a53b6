"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.ingest`."""

from reelkin.plans.inputs_sql import (
    CHECKED_MOVIE_LINES,
    CHECKED_RATING_LINES,
    CSV_MOVIES,
    CSV_RATINGS,
    EVENTS,
    RATINGS_WITH_IDS,
    CATALOG_MOVIE_IDS,
    VALID_RATINGS,
    WATCHED_PAIRS,
)

RATINGS_CSV_LOAD = f"SELECT * FROM {CSV_RATINGS}"

MOVIES_CSV_LOAD = f"SELECT * FROM {CSV_MOVIES}"

CSV_QUARANTINE = f"""
SELECT 'ratings' AS source, line_id, file_name, raw_line, reason FROM {CHECKED_RATING_LINES}
WHERE reason IS NOT NULL AND line <> 'userId,movieId,rating,timestamp'
UNION ALL
SELECT 'movies', line_id, file_name, raw_line, reason FROM {CHECKED_MOVIE_LINES}
WHERE reason IS NOT NULL AND line <> 'movieId,title'
"""

RATINGS_DELIVERY_UPSERT = f"""
SELECT user_id, movie_id, rating, rated_at, CASE
    WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
    WHEN delivered THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, false AS delivered FROM {RATINGS_WITH_IDS} UNION ALL SELECT *, true FROM {CSV_RATINGS})
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, delivered DESC, rating DESC NULLS LAST) = 1
"""

CATALOG_DELIVERY_UPSERT = f"""
WITH kept AS (
    SELECT movie_id, list(title ORDER BY title) AS titles
    FROM (SELECT DISTINCT * FROM movies WHERE movie_id IS NOT NULL) GROUP BY movie_id),
delivered AS (
    SELECT movie_id, list(title ORDER BY title) AS titles FROM (SELECT DISTINCT * FROM {CSV_MOVIES}) GROUP BY movie_id)
SELECT movie_id, unnest(coalesce(d.titles, k.titles)) AS title, CASE
    WHEN k.titles IS NULL THEN 'inserted'
    WHEN d.titles IS NULL THEN 'kept'
    WHEN k.titles IS NOT DISTINCT FROM d.titles THEN 'unchanged' ELSE 'updated' END AS action
FROM kept k FULL JOIN delivered d USING (movie_id)
"""

RATINGS_QUALITY_AUDIT = f"""
WITH checks (check_name, n_rows) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'no_time', count(*) FROM ratings WHERE rated_at IS NULL OR rated_at <= 0
    UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN {CATALOG_MOVIE_IDS} l USING (movie_id)
    UNION ALL SELECT 'unknown_user', count(user_id) FROM ratings ANTI JOIN viewers USING (user_id)
    UNION ALL SELECT 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeat_pair', count(*) - (SELECT count(*) FROM {WATCHED_PAIRS}) FROM {RATINGS_WITH_IDS})
SELECT *, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share FROM checks
"""

CATALOG_JOIN_AUDIT = """
WITH counted AS (
    SELECT movie_id, count(*) FILTER (rated) AS n_ratings, count(*) FILTER (NOT rated) AS catalog_rows,
        count(DISTINCT [title]) FILTER (NOT rated) AS n_titles, max(title) AS title
    FROM (SELECT movie_id, title, false AS rated FROM movies UNION ALL SELECT movie_id, NULL, true FROM ratings)
    WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n_ratings, catalog_rows, n_titles, CASE
    WHEN catalog_rows = 0 THEN 'unlisted' WHEN n_ratings = 0 THEN 'unrated'
    WHEN n_titles > 1 THEN 'many_titles' WHEN title IS NULL THEN 'no_title' ELSE 'ok' END AS status
FROM counted
"""

RATING_SHIFT_ALERTS = f"""
WITH history AS (
    SELECT movie_id, count(*) AS n, avg(opinion) AS history_avg, greatest(stddev_pop(opinion), 0.5) AS spread
    FROM (SELECT movie_id, avg(rating) AS opinion FROM {VALID_RATINGS} GROUP BY user_id, movie_id) GROUP BY movie_id),
dated AS (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day FROM {EVENTS} WHERE rating BETWEEN 0.5 AND 5),
live AS (
    SELECT movie_id, day, count(*) AS n_users, avg(opinion) AS live_avg
    FROM (SELECT movie_id, day, avg(rating) AS opinion FROM dated GROUP BY user_id, movie_id, day) GROUP BY ALL)
SELECT live.*, history_avg, (live_avg - history_avg) / spread / sqrt(1 / n_users + 1 / n) AS z_score,
    abs(round(z_score, 9)) >= 3 AS alert
FROM live JOIN history USING (movie_id) WHERE n_users >= 10 AND n >= 10
"""
