"""Calendar arithmetic on month labels (201907) and quarter labels (2019Q3)."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    floor,
    lit,
    regexp_extract,
    substr,
    substring,
    trim,
)

from panelcast.functions.lookups import lookup

_MONTH_LABEL_PATTERN = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")
_QUARTER_BY_MONTH = {f"{month:02}": f"Q{(month + 2) // 3}" for month in range(1, 13)}


def _parse_month_label(label: str) -> int:
    return int(label[:4]) * 12 + int(label[4:]) - 1


def _format_month_label(month_index: int) -> str:
    return f"{month_index // 12:04}{month_index % 12 + 1:02}"


@dataclass(frozen=True)
class Months:
    """An inclusive range of calendar months."""

    first: str
    last: str

    def __post_init__(self) -> None:
        labels_valid = all(
            _MONTH_LABEL_PATTERN.fullmatch(label) for label in (self.first, self.last)
        )
        if not labels_valid or self.first > self.last:
            raise ValueError(
                f"not a span of yyyyMM months: {self.first} to {self.last}"
            )

    @classmethod
    def of_year(cls, year: int) -> Months:
        return cls(f"{year}01", f"{year}12")

    @classmethod
    def year_ending(cls, last_month: str) -> Months:
        return cls(_format_month_label(_parse_month_label(last_month) - 11), last_month)

    @property
    def numbers(self) -> range:
        """The month indices in the range, as defined by `to_month_index`."""
        return range(_parse_month_label(self.first), _parse_month_label(self.last) + 1)

    @property
    def labels(self) -> list[str]:
        return [_format_month_label(month_index) for month_index in self.numbers]

    @property
    def quarters(self) -> list[str]:
        """The labels of the quarters that overlap the range, in calendar order."""
        return sorted(
            {label[:4] + _QUARTER_BY_MONTH[label[4:]] for label in self.labels}
        )

    @property
    def years(self) -> range:
        return range(int(self.first[:4]), int(self.last[:4]) + 1)

    def shifted(self, months: int) -> Months:
        return Months(
            _format_month_label(_parse_month_label(self.first) + months),
            _format_month_label(_parse_month_label(self.last) + months),
        )

    def hold(self, month: str = "sale_month") -> Column:
        """Check whether a month column is in range. Malformed labels, like 201713, never match."""
        return col(month).isin(self.labels)


def is_valid_month(month: Column) -> Column:
    return month.rlike(rf"\A{_MONTH_LABEL_PATTERN.pattern}\z")


def to_month_index(month: Column) -> Column:
    """Convert a valid month label to months since year 0, so consecutive months differ by 1."""
    yyyymm = month.try_cast("int")
    return (floor(yyyymm / 100) * 12 + yyyymm % 100 - 1).cast("int")


def to_month_label(month_index: Column) -> Column:
    """Convert a month index to a yyyyMM label; the inverse of `to_month_index`."""
    return (floor(month_index / 12) * 100 + month_index % 12 + 1).cast("string")


def extract_year(period: Column) -> Column:
    """Extract the year from a month or quarter label."""
    return substring(period, 1, 4)


def quarter_of(month: Column) -> Column:
    """Return the quarter label for a month, or just the year if the month is malformed."""
    return concat_ws(
        "", extract_year(month), lookup(_QUARTER_BY_MONTH, substring(month, 5, 2))
    )


def add_years(period: Column, years: Column | int) -> Column:
    """Shift a year, quarter or month label by whole years."""
    year = extract_year(period).try_cast("int") + years
    return concat(year.cast("string"), substr(period, lit(5)))


def rolling_year_name(end_quarter: str) -> str:
    """Return the label of the rolling year ending in `end_quarter`, e.g. MAT20Q3 for 2020Q3."""
    return f"MAT{end_quarter[2:]}"


def rolling_year_label(quarter: Column, last_month: str) -> Column:
    """Map a quarter to one of the two rolling years up to `last_month`; null if in neither."""
    latest_year = Months.year_ending(last_month)
    labels_by_quarter = {
        quarter_label: rolling_year_name(year.quarters[-1])
        for year in (latest_year, latest_year.shifted(-12))
        for quarter_label in year.quarters[-4:]
    }
    return lookup(labels_by_quarter, quarter)


def spreadsheet_date(cell: Column) -> Column:
    """Parse a spreadsheet serial date (43831 is 2020-01-01); null for any other text."""
    days = regexp_extract(trim(cell), r"\A([0-9]{1,6})(?:\.[0-9]+)?\z", 1).try_cast(
        "int"
    )
    return date_add(lit("1899-12-30").cast("date"), days)
