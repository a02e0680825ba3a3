"""Strategies for splitting a table into named slices. Each assigns every row to exactly one slice.

Date boundaries fall at midnight in the session time zone, which is UTC in a job.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date

from tablehaul.errors import TransferError
from tablehaul.functions.periods import UNDATED, format_period
from tablehaul.functions.rows import quote_column, quote_columns

_YEAR_PATTERN = r"(?:[0-9]{4}|\+[1-9][0-9]{4,}|-[0-9]{4,})"
_PERIOD_NAME_PATTERNS = {
    "year": _YEAR_PATTERN,
    "month": _YEAR_PATTERN + "-[0-9]{2}",
    "day": _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}",
}


class SlicingStrategy(Protocol):
    """Interface for assigning rows to named slices."""

    def name_of_row(self) -> Column:
        """Return an expression for each row's slice name, which is never null."""

    def condition(self, name: str) -> str:
        """Return a SQL predicate for one slice, in a form that sources can push down. Raise on an invalid name."""

    def conditions(self, names: Collection[str]) -> list[str]:
        """Return the fewest SQL predicates covering the named slices, merging adjacent slices into one range."""


def validate_slice_names(strategy: SlicingStrategy, names: Collection[str]) -> None:
    """Raise on a name the strategy cannot produce, which would otherwise look like an empty slice."""
    for name in names:
        strategy.condition(name)


def in_slices(strategy: SlicingStrategy, names: Collection[str]) -> Column:
    """Return a predicate matching the rows in the named slices."""
    validate_slice_names(strategy, names)
    return expr(_build_balanced_or(strategy.conditions(names) or ["false"]))


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, so thousands of them do not overflow the parser's stack."""
    mid = len(conditions) // 2
    return (
        f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"
        if mid
        else f"({conditions[0]})"
    )


def _consecutive_ranges(
    names: Iterable[str], to_ordinal: Callable[[str], int]
) -> list[tuple[str, str]]:
    """Return the first and last name of each run of names with consecutive ordinals."""
    runs = groupby(
        enumerate(sorted(set(names), key=to_ordinal)),
        lambda entry: to_ordinal(entry[1]) - entry[0],
    )
    return [(run[0][1], run[-1][1]) for run in (list(entries) for _, entries in runs)]


@dataclass(frozen=True)
class CalendarSlices:
    """One slice per year, month or day of a column (e.g. 2023-08), plus an 'undated' slice for nulls."""

    column: str
    unit: str

    def name_of_row(self) -> Column:
        return format_period(to_date(quote_column(self.column)), self.unit)

    def condition(self, name: str) -> str:
        if name == UNDATED:
            return f"{quote_column(self.column)} IS NULL"
        if not re.fullmatch(_PERIOD_NAME_PATTERNS[self.unit], name):
            raise TransferError(f"{name!r} does not name a {self.unit}")
        return self._between(name, name)

    def conditions(self, names: Collection[str]) -> list[str]:
        ranges = _consecutive_ranges(
            set(names) - {UNDATED}, lambda name: np.datetime64(name).astype(np.int64)
        )
        return [self._between(*bounds) for bounds in ranges] + [
            self.condition(UNDATED)
        ] * (UNDATED in names)

    def _between(self, first: str, last: str) -> str:
        column = quote_column(self.column)
        return f"{column} >= DATE '{first}' AND {column} < DATE '{last}' + INTERVAL 1 {self.unit}"


@dataclass(frozen=True)
class RangeSlices:
    """Slices between ascending date or timestamp boundaries, numbered from 1. The last slice holds nulls.

    Lower bounds are inclusive and upper bounds are exclusive.
    """

    column: str
    limits: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [str(number) for number in range(1, len(self.limits) + 3)]

    def name_of_row(self) -> Column:
        cases = " ".join(
            f"WHEN {self.condition(name)} THEN '{name}'" for name in self.names
        )
        return expr(f"CASE {cases} END")

    def condition(self, name: str) -> str:
        if name not in self.names:
            raise TransferError(f"{name!r} is none of the slices {self.names}")
        return (
            f"{quote_column(self.column)} IS NULL"
            if name == self.names[-1]
            else self._between(name, name)
        )

    def conditions(self, names: Collection[str]) -> list[str]:
        null_slice = self.names[-1]
        ranges = _consecutive_ranges(set(names) - {null_slice}, int)
        return [self._between(*bounds) for bounds in ranges] + [
            self.condition(null_slice)
        ] * (null_slice in names)

    def _between(self, first: str, last: str) -> str:
        column = quote_column(self.column)
        start = int(first) - 2
        end = int(last) - 1
        lower_bound_sql = (
            f"{column} >= '{self.limits[start]}'"
            if start >= 0
            else f"{column} IS NOT NULL"
        )
        return (
            f"{lower_bound_sql} AND {column} < '{self.limits[end]}'"
            if end < len(self.limits)
            else lower_bound_sql
        )


@dataclass(frozen=True)
class HashSlices:
    """Evenly distributed hash buckets, numbered from 0. Rows with the same values of ``columns`` share a slice."""

    columns: tuple[str, ...]
    count: int

    @property
    def _number(self) -> str:
        return f"pmod(xxhash64({', '.join(quote_columns(self.columns))}), {self.count})"

    def name_of_row(self) -> Column:
        return expr(f"string({self._number})")

    def condition(self, name: str) -> str:
        if name not in map(str, range(self.count)):
            raise TransferError(f"{name!r} is no slice number below {self.count}")
        return f"{self._number} = {name}"

    def conditions(self, names: Collection[str]) -> list[str]:
        return [f"{self._number} IN ({', '.join(names)})"] if names else []
