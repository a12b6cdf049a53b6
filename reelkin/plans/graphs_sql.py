"""DuckDB reference queries for :mod:`reelkin.plans.graphs`."""

from reelkin.plans.inputs_sql import MODEL, DEDUPLICATED_MEANS, STORED_WATCHED

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {MODEL},
edges AS MATERIALIZED (SELECT unnest([popular_id, movie_id]) AS a, unnest([movie_id, popular_id]) AS b FROM links),
reach (movie_id, origin) AS (
    SELECT a, a FROM edges UNION SELECT b, origin FROM reach JOIN edges ON a = movie_id WHERE origin < b)
SELECT movie_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS n_movies
FROM reach GROUP BY movie_id
"""

# Edges only point to higher ids, so the graph is acyclic and the sum over all walks is finite.
SIMILARITY_PAGERANK = f"""
WITH RECURSIVE {MODEL},
edges AS MATERIALIZED (
    SELECT popular_id AS a, movie_id AS b, count(*) OVER (PARTITION BY popular_id) AS n_out
    FROM links WHERE movie_id <> popular_id),
walks (movie_id, mass) AS (
    SELECT DISTINCT unnest([popular_id, movie_id]), 1::DOUBLE FROM links
    UNION ALL SELECT b, sum(0.85 * mass / n_out) FROM walks JOIN edges ON a = movie_id GROUP BY b)
SELECT movie_id, (SELECT count(*) FROM edges WHERE b = movie_id) AS n_in, sum(mass) / sum(sum(mass)) OVER () AS score
FROM walks GROUP BY movie_id
"""

RECOMMEND_MULTI_HOP = f"""
WITH RECURSIVE {MODEL},
reach (user_id, movie_id, hops) AS (
    SELECT user_id, movie_id, 0 FROM {STORED_WATCHED}
    UNION SELECT user_id, l.movie_id, hops + 1
    FROM reach r JOIN links l ON l.popular_id = r.movie_id AND l.movie_id <> l.popular_id),
nearest AS (SELECT user_id, movie_id, min(hops) AS hops FROM reach GROUP BY user_id, movie_id)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY hops, rating_avg DESC NULLS LAST, movie_id)::INT AS rank,
    movie_id, hops, rating_avg
FROM nearest JOIN {DEDUPLICATED_MEANS} USING (movie_id) WHERE hops > 0 QUALIFY rank <= 10
"""
