"""Aggregation and binning helpers shared across reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(condition: Column | str) -> Column:
    """Return the fraction of all rows where ``condition`` is true, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def true_ratio(flag: Column | str) -> Column:
    """Return the fraction of non-null ``flag`` values that are true."""
    return F.try_divide(F.count_if(flag), F.count(flag))


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def is_set(flag: str) -> Column:
    """Return whether a nullable flag is true, treating null as false."""
    return F.coalesce(F.col(flag), F.lit(False))


class Band(NamedTuple):
    """A labelled integer range with an inclusive ``upper`` bound; the last band is unbounded."""

    label: str
    upper: int | None = None


def band_index(value: Column, bands: Sequence[Band]) -> Column:
    """Return the index of the band containing ``value``, or null for a null value."""
    return sum((value > band.upper).cast("int") for band in bands[:-1])


def band_label(index: Column, bands: Sequence[Band]) -> Column:
    """Return the label of the band at ``index``, or null if there is none."""
    return F.get(F.lit([band.label for band in bands]), index)
