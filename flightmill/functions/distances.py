"""Distances between airports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on route distance: half of the Earth's circumference.
MAX_MILES = 12_500


def is_plausible_distance(distance_col: str = "distance") -> Column:
    """Check whether the distance is between 1 and MAX_MILES miles, inclusive."""
    return F.col(distance_col).between(1, MAX_MILES)
