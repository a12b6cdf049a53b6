"""Tunable recommender parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Serving defaults: recommendations per user, micro-batch interval, users displayed per batch, Kafka topic.
LIST_LENGTH = 3
BATCH_SECONDS = 5
SHOWN_USERS = 20
RATINGS_TOPIC = "ratings"

# The rating scale.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
RATING_STEP = 0.5


@dataclass(frozen=True)
class SimilarityRules:
    """Thresholds and options for selecting a movie's nearest neighbours.

    Attributes:
        min_ratings: minimum number of ratings for a movie to count as popular and get a neighbour list.
        min_common: minimum number of co-ratings for a pair to be scored.
        neighbours: maximum number of neighbours per movie.
        count_repeats: whether to count a user's duplicate ratings of a movie. If so, duplicates create
            self-pairs and can push a similarity score outside the range 0 to 1.
        two_sided: whether a movie also gets neighbours with lower ids. By default a pair is assigned only
            to the movie with the lower id.
    """

    min_ratings: int = 200
    min_common: int = 3
    neighbours: int = 3
    count_repeats: bool = True
    two_sided: bool = False

    def __post_init__(self) -> None:
        for name in ("min_ratings", "min_common", "neighbours"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )


DEFAULT_RULES = SimilarityRules()
