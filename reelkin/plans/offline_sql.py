"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.offline`."""

from reelkin.plans.inputs_sql import (
    CSV_MOVIES,
    CSV_RATINGS,
    RATINGS_WITH_IDS,
    MODEL,
    DEDUPLICATED_MEANS,
    POPULAR,
    build_means_sql,
    build_wide_sql,
)

OFFLINE_TRAINING_JOB = f"""
SELECT 'movies' AS table_name, movie_id, title, rating_avg FROM {build_means_sql(CSV_RATINGS, CSV_MOVIES)}
UNION ALL BY NAME
SELECT 'similar' AS table_name, popular_id AS movie_id, item_1, item_2, item_3 FROM {build_wide_sql(CSV_RATINGS)}
"""

MOVIE_MEANS_PUBLISH = f"SELECT * FROM {build_means_sql()}"

SIMILAR_TABLE_PUBLISH = f"SELECT * FROM {build_wide_sql()}"

MORE_LIKE_THIS = f"""
WITH {MODEL}, shown AS {DEDUPLICATED_MEANS}
SELECT l.popular_id, own.title, list(
    {{'movie_id': l.movie_id, 'title': other.title, 'rating_avg': other.rating_avg, 'jaccard': jaccard}} ORDER BY rank
    ) AS shelf
FROM links l JOIN shown other ON other.movie_id = l.movie_id LEFT JOIN shown own ON own.movie_id = l.popular_id
WHERE l.movie_id <> l.popular_id GROUP BY l.popular_id, own.title
"""

POPULAR_MOVIES = f"SELECT * FROM {POPULAR}"

MOVIE_DAMPED_RANKING = """
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
damped AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS rating_avg,
        (sum(rating) + 25 * (SELECT avg(rating) FROM usable)) / (count(*) + 25) AS damped_avg
    FROM usable GROUP BY movie_id)
SELECT *, row_number() OVER (ORDER BY round(damped_avg, 9) DESC, movie_id) AS rank FROM damped
"""

MOVIE_RATER_LISTS = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_ratings,
        row_number() OVER (PARTITION BY movie_id ORDER BY user_id, rating NULLS FIRST) - 1 AS place
    FROM {RATINGS_WITH_IDS})
SELECT movie_id, (place // 1000)::INT AS block_no, n_ratings,
    list({{'user_id': user_id, 'rating': rating}} ORDER BY place) AS raters
FROM placed GROUP BY movie_id, block_no, n_ratings
"""

USER_HISTORIES = f"""
SELECT user_id, count(*) AS n_entries, list(
    {{'movie_id': movie_id, 'rating': rating, 'n_ratings': n_ratings}} ORDER BY movie_id, rating NULLS FIRST
    ) AS history
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_ratings FROM {RATINGS_WITH_IDS}) GROUP BY user_id
"""

NEXT_MOVIE_TRANSITIONS = f"""
WITH steps AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), movie_id) AS next_id
    FROM {RATINGS_WITH_IDS} WHERE rated_at > 0 GROUP BY user_id, movie_id),
counted AS (
    SELECT movie_id, next_id, count(*) AS n_users, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
    FROM steps WHERE next_id IS NOT NULL GROUP BY movie_id, next_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, next_id)::INT AS rank,
    next_id, n_users, share
FROM counted WHERE n_users >= 3 QUALIFY rank <= 3
"""
