"""Column expressions for similarity scores and ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide

from reelkin.settings import HIGHEST_RATING, LOWEST_RATING, RATING_STEP


def jaccard(n_common: str = "n_common", n_a: str = "n_a", n_b: str = "n_b") -> Column:
    """Compute Jaccard similarity from three count columns, returning 0 if duplicates make the union size 0."""
    union_size = col(n_a) + col(n_b) - col(n_common)
    return coalesce(try_divide(n_common, union_size), lit(0.0))


def round_score(score: str) -> Column:
    """Round a score to nine decimals so that floating-point summation order can't affect tie-breaking."""
    return F.round(score, 9)


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is within the inclusive bounds of the rating scale."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def is_valid_rating_step(rating: Column) -> Column:
    """Check whether a rating is a value the rating form allows: in range and a multiple of ``RATING_STEP``."""
    return is_in_rating_range(rating) & (rating % RATING_STEP == 0)


def clip_rating(rating: Column) -> Column:
    """Clip a value to the bounds of the rating scale."""
    return least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
