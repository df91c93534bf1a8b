"""Credit bureau score range and reporting bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SCORE = 300
MAX_SCORE = 850
BAND_WIDTH = 50
BANDS = tuple(range(MIN_SCORE, MAX_SCORE, BAND_WIDTH))


def valid_score(score: Column) -> Column:
    """Replace out-of-range scores, such as the sentinel values 0, -1 and 9999, with null."""
    return F.when(score.between(MIN_SCORE, MAX_SCORE), score)


def score_band(score: Column) -> Column:
    """Return the lower bound of a valid score's band. ``MAX_SCORE`` falls in the last band."""
    lower_bound = score - (score - MIN_SCORE) % BAND_WIDTH
    return F.when(score == MAX_SCORE, BANDS[-1]).otherwise(lower_bound)
