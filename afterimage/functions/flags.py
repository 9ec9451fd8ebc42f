"""Column expressions for nullable boolean flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def transition_date(
    flag: Column | str, previous_flag: Column | str, version_ts: Column | str
) -> Column:
    """Return the date of `version_ts` if the flag became true in this version, otherwise null.

    A flag that is true in the first version counts as a transition; one that stays true does not.
    """
    return F.when(is_true(flag) & ~is_true(previous_flag), F.to_date(version_ts))
