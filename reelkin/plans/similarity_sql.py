"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.similarity`."""

from reelkin.plans.inputs_sql import (
    RATINGS_WITH_IDS,
    CATALOG_MOVIE_IDS,
    POPULAR,
    VALID_RATINGS,
    WATCHED_PAIRS,
    RATINGS_WITH_LIVE_EVENTS,
    links,
    build_pairs_sql,
)

_LATEST_FIFTY = f"""(
    SELECT * FROM {RATINGS_WITH_IDS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) <= 50)"""

PAIR_JACCARD = f"SELECT * FROM {build_pairs_sql()}"

PAIR_ASSOCIATION_SCORES = f"""
SELECT movie_a, movie_b, n_common, n_common / sqrt(n_a * n_b) AS cosine,
    n_common / n_a AS confidence_ab, n_common / n_b AS confidence_ba,
    n_common * (SELECT count(DISTINCT user_id) FROM {RATINGS_WITH_IDS}) / (n_a * n_b) AS lift
FROM {build_pairs_sql(WATCHED_PAIRS)}
"""

PAIR_RATING_CORRELATION = f"""
WITH latest AS (
    SELECT * FROM {VALID_RATINGS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
correlated AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
        CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating) THEN corr(a.rating, b.rating) END AS r
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM latest GROUP BY movie_id HAVING count(*) >= 200)
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 3)
SELECT movie_a, movie_b, n_common, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation FROM correlated
"""

CORATED_TRIPLES = f"""
WITH seen AS MATERIALIZED (SELECT * FROM {WATCHED_PAIRS} w SEMI JOIN {POPULAR} p USING (movie_id))
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, c.movie_id AS movie_c, count(*) AS n_users
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    JOIN seen c ON b.user_id = c.user_id AND b.movie_id < c.movie_id
GROUP BY ALL HAVING count(*) >= 20
"""

SIMILAR_TOP3 = f"SELECT * FROM {links()}"

SIMILAR_DISTINCT_RATERS = f"SELECT * FROM {links(WATCHED_PAIRS)}"

SIMILAR_TWO_SIDED = f"SELECT * FROM {links(WATCHED_PAIRS, two_sided=True)}"

SIMILAR_CAPPED_HISTORIES = f"SELECT * FROM {links(_LATEST_FIFTY)}"

SIMILAR_INCREMENTAL_UPDATE = f"SELECT * FROM {links(RATINGS_WITH_LIVE_EVENTS)}"

SIMILAR_CHANGE_REPORT = f"""
WITH old_links AS {links()}, new_links AS {links(RATINGS_WITH_LIVE_EVENTS)}
SELECT popular_id, movie_id, o.rank AS old_rank, n.rank AS new_rank, o.jaccard AS old_jaccard, n.jaccard AS new_jaccard,
    CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'dropped'
        WHEN o.rank <> n.rank THEN 'moved' ELSE 'same' END AS status
FROM old_links o FULL JOIN new_links n USING (popular_id, movie_id)
"""

SIMILAR_TABLE_AUDIT = f"""
SELECT p.movie_id AS popular_id, count(l.movie_id) AS n_neighbours,
    count(*) FILTER (l.movie_id = p.movie_id) AS n_self,
    count(l.movie_id) FILTER (m.movie_id IS NULL) AS n_unlisted,
    count(*) FILTER (jaccard <= 0 OR jaccard > 1) AS n_out_of_range,
    count(*) FILTER (m.movie_id <> p.movie_id) AS n_usable
FROM {POPULAR} p LEFT JOIN {links()} l ON l.popular_id = p.movie_id LEFT JOIN {CATALOG_MOVIE_IDS} m ON m.movie_id = l.movie_id
GROUP BY p.movie_id
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (SELECT * FROM unnest([50, 100, 200, 400, 800]) a (min_ratings), unnest([3, 10, 30]) b (min_common)),
counts AS (SELECT count(*) AS n FROM {RATINGS_WITH_IDS} GROUP BY movie_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY min_ratings, min_common, movie_a ORDER BY jaccard DESC, movie_b) AS rank
    FROM grid LEFT JOIN {build_pairs_sql(min_ratings=50)} ON n_a >= min_ratings AND n_common >= min_common)
SELECT min_ratings, min_common, (SELECT count(*) FROM counts WHERE n >= min_ratings) AS n_popular,
    count(movie_a) AS n_pairs, count(movie_a) FILTER (rank <= 3) AS n_links,
    count(DISTINCT movie_a) AS n_sources, count(DISTINCT movie_b) FILTER (rank <= 3) AS n_neighbours
FROM ranked GROUP BY min_ratings, min_common
"""
