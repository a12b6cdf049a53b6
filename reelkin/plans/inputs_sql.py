"""Shared subqueries for the DuckDB statements, written for readability rather than performance."""

INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
IDS_NOT_NULL = "user_id IS NOT NULL AND movie_id IS NOT NULL"
RATING_SORT_ORDER = "rating_avg DESC NULLS LAST, movie_id, title NULLS LAST"

RATINGS_WITH_IDS = f"(SELECT * FROM ratings WHERE {IDS_NOT_NULL})"
VALID_RATINGS = (
    f"(SELECT * FROM ratings WHERE {IDS_NOT_NULL} AND rating BETWEEN 0.5 AND 5)"
)
WATCHED_PAIRS = f"(SELECT DISTINCT user_id, movie_id FROM ratings WHERE {IDS_NOT_NULL})"
POPULAR = f"(SELECT movie_id, count(*) AS n_ratings FROM {RATINGS_WITH_IDS} GROUP BY movie_id HAVING count(*) >= 200)"
CATALOG_MOVIE_IDS = "(SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)"
EVENTS = f"(SELECT DISTINCT * FROM live_ratings WHERE {IDS_NOT_NULL})"
RATINGS_WITH_LIVE_EVENTS = """(
    SELECT user_id, movie_id, rating FROM ratings
    UNION ALL SELECT user_id, movie_id, rating FROM (SELECT DISTINCT * FROM live_ratings))"""

CHECKED_RATING_LINES = rf"""(
    WITH lines AS (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM rating_lines),
    split AS (
        SELECT *, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '(?s)^"(.*)"$', '\1')) AS f
        FROM lines),
    typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(f[1], '{INTEGER}') THEN try_cast(f[1] AS BIGINT) END AS user_id,
            CASE WHEN regexp_full_match(f[2], '{INTEGER}') THEN try_cast(f[2] AS BIGINT) END AS movie_id,
            CASE WHEN regexp_full_match(f[3], '{DECIMAL}') THEN try_cast(f[3] AS DOUBLE) END AS rating,
            CASE WHEN regexp_full_match(f[4], '{INTEGER}') THEN try_cast(f[4] AS BIGINT) END AS rated_at
        FROM split)
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
        WHEN (rating IS NULL AND f[3] <> '') OR (rated_at IS NULL AND f[4] <> '') THEN 'bad_value' END AS reason
    FROM typed)"""
CSV_RATINGS = f"(SELECT user_id, movie_id, rating, rated_at FROM {CHECKED_RATING_LINES} WHERE reason IS NULL)"

CHECKED_MOVIE_LINES = rf"""(
    WITH lines AS (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM movie_lines),
    split AS (SELECT *, split_part(line, ',', 1) AS id, substr(line, strpos(line, ',') + 1) AS rest FROM lines),
    typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(id, '{INTEGER}|"{INTEGER}"') THEN try_cast(trim(id, '"') AS BIGINT) END
                AS movie_id,
            nullif(replace(regexp_replace(rest, '(?s)^"(.*)"$', '\1'), '""', '"'), '') AS title
        FROM split)
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN NOT contains(line, ',') THEN 'field_count'
        WHEN movie_id IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(rest, '[^",]*|"([^"]|"")*"') THEN 'bad_value' END AS reason
    FROM typed)"""
CSV_MOVIES = f"(SELECT movie_id, title FROM {CHECKED_MOVIE_LINES} WHERE reason IS NULL)"

PARSED_MESSAGES = f"""(
    WITH split AS (
        SELECT *,
            list_transform(string_split(payload, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13))) AS f
        FROM live_messages),
    typed AS (
        SELECT msg_id, received_at, to_timestamp(floor(epoch(received_at) / 5) * 5) AS batch_start,
            CASE WHEN regexp_full_match(f[1], '{INTEGER}') THEN try_cast(f[1] AS BIGINT) END AS user_id,
            CASE WHEN regexp_full_match(f[2], '{INTEGER}') THEN try_cast(f[2] AS BIGINT) END AS movie_id,
            CASE WHEN regexp_full_match(f[3], '{DECIMAL}') THEN try_cast(f[3] AS DOUBLE) END AS rating,
            CASE WHEN regexp_full_match(f[4], '{INTEGER}') THEN try_cast(f[4] AS BIGINT) END AS rated_at
        FROM split)
    SELECT *, {IDS_NOT_NULL} AS accepted FROM typed)"""
MESSAGES = f"(SELECT *, msg_id AS event_id FROM {PARSED_MESSAGES} WHERE accepted)"


def build_means_sql(ratings: str = "ratings", movies: str = "movies") -> str:
    """Build a subquery for mean ratings: ``(movie_id, rating_avg, title)``."""
    return f"""(
    SELECT movie_id, avg(rating) AS rating_avg, title
    FROM {ratings} r JOIN (SELECT DISTINCT movie_id, title FROM {movies}) m USING (movie_id)
    GROUP BY movie_id, title)"""


def build_pairs_sql(
    ratings: str = "ratings", min_ratings: int = 200, two_sided: bool = False
) -> str:
    """Build a ratings self-join on ``user_id`` that returns ``(movie_a, movie_b, n_a, n_b, n_common, jaccard)``."""
    pair_condition = "a.movie_id <> b.movie_id" if two_sided else "a.row_no < b.row_no"
    return f"""(
    WITH numbered AS MATERIALIZED (
        SELECT user_id, movie_id, row_number() OVER (ORDER BY movie_id) AS row_no,
            count(*) OVER (PARTITION BY movie_id) AS n
        FROM {ratings} WHERE {IDS_NOT_NULL})
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common,
        coalesce(count(*) / nullif(a.n + b.n - count(*), 0), 0) AS jaccard
    FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND {pair_condition}
    WHERE a.n >= {min_ratings}
    GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 3)"""


def links(ratings: str = "ratings", k: int = 3, two_sided: bool = False) -> str:
    """Build a subquery for the top ``k`` neighbours: ``(popular_id, rank, movie_id, n_common, jaccard)``."""
    return f"""(
    SELECT movie_a AS popular_id, row_number() OVER (PARTITION BY movie_a ORDER BY jaccard DESC, movie_b)::INT AS rank,
        movie_b AS movie_id, n_common, jaccard
    FROM {build_pairs_sql(ratings, two_sided=two_sided)} QUALIFY rank <= {k})"""


def model(ratings: str = "ratings", movies: str = "movies") -> str:
    """Build the ``links`` and ``means`` CTEs."""
    return f"links AS MATERIALIZED {links(ratings)}, means AS MATERIALIZED {build_means_sql(ratings, movies)}"


def build_wide_sql(ratings: str = "ratings") -> str:
    """Build a subquery that pivots neighbours to wide format: ``(popular_id, item_1, item_2, item_3)``."""
    item_expr = "first({'movie_id': movie_id, 'jaccard': jaccard})"
    item_columns = ", ".join(
        f"{item_expr} FILTER (rank = {rank}) AS item_{rank}" for rank in (1, 2, 3)
    )
    return (
        f"(SELECT popular_id, {item_columns} FROM {links(ratings)} GROUP BY popular_id)"
    )


def watched(state: str = "watch_state", column: str = "movie_list") -> str:
    """Build a subquery that unnests a list column into distinct, non-null ``(user_id, movie_id)`` pairs."""
    return f"(SELECT DISTINCT * FROM (SELECT user_id, unnest({column}) AS movie_id FROM {state}) WHERE {IDS_NOT_NULL})"


def build_recommendations_sql(watched_pairs: str) -> str:
    """Build a subquery for each user's top three recommendations: ``(user_id, rank, movie_id, title, rating_avg)``.

    Requires the CTEs from :func:`model`.
    """
    return f"""(
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {RATING_SORT_ORDER})::INT AS rank,
        movie_id, title, rating_avg
    FROM (
        SELECT w.user_id, l.movie_id FROM {watched_pairs} w JOIN links l ON l.popular_id = w.movie_id
        EXCEPT SELECT user_id, movie_id FROM {watched_pairs}) unseen
    JOIN means USING (movie_id) QUALIFY rank <= 3)"""


def build_recommend_lists_sql(watched_pairs: str) -> str:
    """Build a subquery for recommendation lists: ``(user_id, ids, titled)``.

    Includes only users with a candidate in the catalog. Requires the CTEs from :func:`model`.
    """
    return f"""(
    SELECT user_id, coalesce(ids, []) AS ids, coalesce(titled, []) AS titled
    FROM (
        SELECT DISTINCT w.user_id
        FROM {watched_pairs} w JOIN links l ON l.popular_id = w.movie_id JOIN means m ON m.movie_id = l.movie_id) served
    LEFT JOIN (
        SELECT user_id, list(movie_id ORDER BY rank) AS ids,
            list({{'movie_id': movie_id, 'title': title}} ORDER BY rank) AS titled
        FROM {build_recommendations_sql(watched_pairs)} GROUP BY user_id) filled USING (user_id))"""


def build_extended_watch_lists_sql(
    events: str, state: str = "(SELECT * FROM watch_state WHERE false)"
) -> str:
    """Build a subquery that appends movies from ``events`` to the stored watch lists: ``(user_id, movie_list)``.

    Lists are deduplicated, and users with no movies are omitted.
    """
    return f"""(
    SELECT user_id, list(movie_id ORDER BY received_at NULLS FIRST, place) AS movie_list
    FROM (
        SELECT * FROM (
            SELECT user_id, movie_id, received_at, event_id AS place FROM {events}
            UNION ALL SELECT user_id, unnest(movie_list), NULL, generate_subscripts(movie_list, 1) FROM {state})
        WHERE {IDS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY received_at NULLS FIRST, place) = 1)
    GROUP BY user_id)"""


MODEL = model()
STORED_WATCHED = watched()
DEDUPLICATED_MEANS = "(SELECT movie_id, max(rating_avg) AS rating_avg, min(title) AS title FROM means GROUP BY movie_id)"
