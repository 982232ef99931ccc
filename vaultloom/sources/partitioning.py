"""Date-based table partitioning schemes."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultloom.functions.dates import month_diff, timestamp_literal

# Spark's placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive at both ends."""

    first: date = date.min
    last: date = date.max

    def overlaps(self, other: DateRange) -> bool:
        return self.first <= other.last and other.first <= self.last

    def contains(self, other: DateRange) -> bool:
        return self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class DailyPartitioning:
    """One partition for each calendar day of ``column``."""

    column: str

    schema = "partition_day date"

    def values(self, as_of: datetime) -> dict[str, Column]:
        """Return the partition column expressions for rows written at ``as_of``."""
        return {"partition_day": F.col(self.column).cast("date")}

    def days(self, folder: str) -> DateRange | None:
        """Return the date range of a partition folder, or None for the null-date partition."""
        day = _parse_partition_values(folder)["partition_day"]
        return (
            None
            if day == _NULL_PARTITION_VALUE
            else DateRange(date.fromisoformat(day), date.fromisoformat(day))
        )


@dataclass(frozen=True)
class TieredPartitioning:
    """Partitions recent rows by day, older rows by month and the oldest by year, to limit the partition count.

    A row is partitioned by year once ``years`` year boundaries separate its date from the write time.
    Until then, it is partitioned by month once ``months`` month boundaries have passed.
    """

    column: str
    months: int = 3
    years: int = 2

    schema = "tier string, tier_start date"

    def values(self, as_of: datetime) -> dict[str, Column]:
        """Return the partition column expressions for rows written at ``as_of``."""
        day = F.col(self.column).cast("date")
        by_year = F.year(day) <= as_of.year - self.years
        by_month = month_diff(day, timestamp_literal(as_of)) >= self.months
        return {
            "tier": F.when(day.isNull(), "undated")
            .when(by_year, "year")
            .when(by_month, "month")
            .otherwise("day"),
            "tier_start": F.when(by_year, F.trunc(day, "year"))
            .when(by_month, F.trunc(day, "month"))
            .otherwise(day),
        }

    def days(self, folder: str) -> DateRange | None:
        """Return the date range of a partition folder, or None for the null-date partition."""
        values = _parse_partition_values(folder)
        if values["tier"] == "undated":
            return None
        start_date = date.fromisoformat(values["tier_start"])
        end_date_by_tier = {
            "day": start_date,
            "month": start_date.replace(
                day=calendar.monthrange(start_date.year, start_date.month)[1]
            ),
            "year": start_date.replace(month=12, day=31),
        }
        return DateRange(start_date, end_date_by_tier[values["tier"]])

    def never_aging(self) -> TieredPartitioning:
        """Return a partitioning with the same folder naming that keeps every row in the day tier."""
        return TieredPartitioning(
            self.column, months=12 * date.max.year, years=date.max.year
        )

    def has_aged(self, folder: str, as_of: datetime) -> bool:
        """Return whether a partition folder's rows belong in a coarser tier at ``as_of``."""
        tier = _parse_partition_values(folder)["tier"]
        if tier in ("year", "undated"):
            return False
        start_date = self.days(folder).first
        years_old = as_of.year - start_date.year
        months_old = years_old * 12 + as_of.month - start_date.month
        return years_old >= self.years or (tier == "day" and months_old >= self.months)


Partitioning = DailyPartitioning | TieredPartitioning

BY_LOAD_DATE = TieredPartitioning("load_dt")


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in folder.split("/"))
