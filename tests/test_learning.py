"""Compare the learning algorithms with dense linear algebra, with hot-key handling forced on."""

from __future__ import annotations

import random

import numpy as np
import pytest
from reelkin.learning.segments import cluster_users_by_taste
from tests.builders import make_ratings


def test_segment_count_does_not_exceed_distinct_vector_count(spark):
    assignments = cluster_users_by_taste(
        make_ratings(spark, [(1, 1), (2, 1), (3, 2)]), min_ratings=1
    ).users.collect()
    assert len({row.segment for row in assignments}) == 2 and all(
        row.distance < 1e-6 for row in assignments
    )
