"""DuckDB SQL equivalents of the queries in :mod:`reelkin.plans.recommendations`."""

from reelkin.plans.inputs_sql import (
    EVENTS,
    RATINGS_WITH_IDS,
    CATALOG_MOVIE_IDS,
    MESSAGES,
    MODEL,
    DEDUPLICATED_MEANS,
    POPULAR,
    STORED_WATCHED,
    VALID_RATINGS,
    WATCHED_PAIRS,
    RATINGS_WITH_LIVE_EVENTS,
    build_recommend_lists_sql,
    links,
    model,
    build_recommendations_sql,
    watched,
)

_STORED_STATE_CTES = f"""{MODEL}, seen AS {STORED_WATCHED}, top AS {build_recommendations_sql("seen")},
suggested AS (SELECT user_id, l.* FROM seen JOIN links l ON l.popular_id = seen.movie_id)"""

RECOMMENDATION_CANDIDATES = f"""
WITH {_STORED_STATE_CTES}
SELECT s.user_id, s.movie_id, count(*) AS n_sources, count(seen.movie_id) > 0 AS watched
FROM suggested s LEFT JOIN seen ON seen.user_id = s.user_id AND seen.movie_id = s.movie_id
GROUP BY s.user_id, s.movie_id
"""

RECOMMEND_TOP3 = f"WITH {_STORED_STATE_CTES} SELECT * FROM top"

RECOMMEND_BY_SIMILARITY = f"""
WITH {_STORED_STATE_CTES}, scored AS (
    SELECT user_id, movie_id, sum(jaccard) AS score, count(*) AS n_sources
    FROM suggested ANTI JOIN seen USING (user_id, movie_id) WHERE movie_id IN {CATALOG_MOVIE_IDS} GROUP BY user_id, movie_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
    movie_id, score, n_sources
FROM scored QUALIFY rank <= 3
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {_STORED_STATE_CTES},
own AS (SELECT user_id, movie_id, min(rank) AS place FROM top SEMI JOIN viewers USING (user_id) GROUP BY ALL),
chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY rating_avg DESC NULLS LAST, movie_id) AS place
    FROM {DEDUPLICATED_MEANS} m SEMI JOIN {POPULAR} p USING (movie_id)),
choices AS (
    SELECT *, 'similar' AS source FROM own
    UNION ALL SELECT *, 'chart' FROM (SELECT user_id, chart.* FROM viewers, chart) c
        ANTI JOIN seen USING (user_id, movie_id) ANTI JOIN own USING (user_id, movie_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY source DESC, place)::INT AS rank, movie_id, source
FROM choices QUALIFY rank <= 3
"""

RECOMMENDATION_REASONS = f"""
WITH {_STORED_STATE_CTES}
SELECT user_id, s.movie_id, popular_id AS because_id,
    (SELECT min(title) FROM movies m WHERE m.movie_id = popular_id) AS because_title,
    jaccard, count(*) OVER (PARTITION BY user_id, s.movie_id) AS n_sources
FROM suggested s SEMI JOIN top USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, s.movie_id ORDER BY jaccard DESC, popular_id) = 1
"""

# Each (user, batch) pair gets a surrogate user ID whose watch history covers all events up to and including that batch.
RECOMMENDATION_LOG_REPLAY = f"""
WITH {MODEL}, events AS MATERIALIZED (SELECT * FROM {MESSAGES} m SEMI JOIN viewers USING (user_id)),
batches AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT user_id, batch_start FROM events)),
seen AS MATERIALIZED (
    SELECT DISTINCT b.id AS user_id, e.movie_id
    FROM batches b JOIN events e ON e.user_id = b.user_id AND e.batch_start <= b.batch_start)
SELECT b.batch_start, b.user_id, n_watched, titled AS recommendations
FROM batches b JOIN {build_recommend_lists_sql("seen")} f ON f.user_id = b.id
    JOIN (SELECT user_id, count(*) AS n_watched FROM seen GROUP BY user_id) n ON n.user_id = b.id
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_STORED_STATE_CTES}, shown AS (
    SELECT movie_id, count(DISTINCT user_id) AS n_users, count(*) FILTER (rank = 1) AS n_first
    FROM {CATALOG_MOVIE_IDS} l LEFT JOIN top USING (movie_id) GROUP BY movie_id)
SELECT *, row_number() OVER by_users AS rank,
    sum(n_users) OVER by_users / nullif(sum(n_users) OVER (), 0) AS cumulative_share
FROM shown WINDOW by_users AS (ORDER BY n_users DESC, movie_id)
"""

RECOMMENDATION_UPTAKE = f"""
SELECT movie_id, count(*) AS n_offered, count(taken) AS n_taken, count(taken) / count(*) AS uptake
FROM ({watched(column="recommend_list")} EXCEPT {STORED_WATCHED}) offers
    LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS taken FROM live_ratings) e USING (user_id, movie_id)
GROUP BY movie_id
"""

HOLDOUT_EVALUATION = f"""
WITH {MODEL}, seen AS MATERIALIZED {WATCHED_PAIRS},
targets AS (SELECT user_id, movie_id FROM {EVENTS} e SEMI JOIN seen USING (user_id) EXCEPT SELECT * FROM seen),
judged AS (SELECT DISTINCT user_id FROM targets),
chart AS (SELECT movie_id, count(*) AS n FROM {RATINGS_WITH_IDS} GROUP BY movie_id),
lists AS (
    SELECT 'similar' AS method, user_id, movie_id, rank FROM {build_recommendations_sql("seen")}
    UNION ALL
    SELECT 'most_rated', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank
    FROM (SELECT * FROM judged, chart) c ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 3),
hits AS (
    SELECT method, user_id, count(DISTINCT movie_id) AS n, min(rank) AS best
    FROM lists JOIN targets USING (user_id, movie_id) GROUP BY method, user_id),
totals AS (
    SELECT method, (SELECT count(*) FROM judged) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
        count(user_id) AS n_lucky, coalesce(sum(1 / best), 0) AS reciprocal
    FROM unnest(['similar', 'most_rated']) m (method) LEFT JOIN hits USING (method) GROUP BY method)
SELECT method, n_users, n_hits, n_lucky / nullif(n_users, 0) AS hit_rate,
    n_hits / nullif(3 * n_users, 0) AS precision_at_3,
    n_hits / nullif((SELECT count(*) FROM targets), 0) AS recall_at_3, reciprocal / nullif(n_users, 0) AS mrr
FROM totals
"""

NEIGHBOUR_RATING_PREDICTION = f"""
WITH opinions AS (SELECT user_id, movie_id, avg(rating) AS opinion FROM {VALID_RATINGS} GROUP BY user_id, movie_id),
general AS (SELECT movie_id, avg(rating) AS mean FROM {VALID_RATINGS} GROUP BY movie_id)
SELECT a.user_id, a.movie_id, count(opinion) AS n_used,
    coalesce(sum(opinion * jaccard) / sum(jaccard) FILTER (opinion IS NOT NULL), max(mean)) AS predicted
FROM (SELECT DISTINCT user_id, movie_id FROM {EVENTS}) a
    LEFT JOIN {links(WATCHED_PAIRS, k=20, two_sided=True)} l ON l.popular_id = a.movie_id
    LEFT JOIN opinions o ON o.user_id = a.user_id AND o.movie_id = l.movie_id
    LEFT JOIN general g ON g.movie_id = a.movie_id
GROUP BY a.user_id, a.movie_id
"""

MOVIE_PROSPECTS = f"""
WITH {_STORED_STATE_CTES}, scored AS (
    SELECT user_id, movie_id, sum(jaccard) AS score, count(*) AS n_sources
    FROM suggested ANTI JOIN seen USING (user_id, movie_id) GROUP BY user_id, movie_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, user_id)::INT AS rank,
    user_id, score, n_sources
FROM scored QUALIFY rank <= 100
"""

RECOMMENDATION_CHANGE_REPORT = f"""
WITH seen AS MATERIALIZED {STORED_WATCHED},
old_lists AS (WITH {MODEL} SELECT user_id, ids FROM {build_recommend_lists_sql("seen")} WHERE ids <> []),
new_lists AS (WITH {model(RATINGS_WITH_LIVE_EVENTS)} SELECT user_id, ids FROM {build_recommend_lists_sql("seen")} WHERE ids <> []),
paired AS (
    SELECT user_id, coalesce(o.ids, []) AS old_list, coalesce(n.ids, []) AS new_list
    FROM old_lists o FULL JOIN new_lists n USING (user_id)),
compared AS (
    SELECT *, list_unique(list_filter(new_list, lambda id: NOT list_contains(old_list, id)))::INT AS n_added,
        list_unique(list_filter(old_list, lambda id: NOT list_contains(new_list, id)))::INT AS n_dropped
    FROM paired)
SELECT *, CASE WHEN old_list = [] THEN 'gained' WHEN new_list = [] THEN 'lost' WHEN old_list = new_list THEN 'same'
    WHEN n_added + n_dropped = 0 THEN 'reordered' ELSE 'changed' END AS status
FROM compared
"""
