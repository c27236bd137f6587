"""The range of years covered by a load or an analysis."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole calendar years."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"the period starts in {self.first_year}, after its end in {self.last_year}"
            )

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def month_count(self) -> int:
        return 12 * (self.last_year - self.first_year + 1)

    def years(self) -> Column:
        """Return the years as an array column."""
        return sequence(lit(self.first_year), lit(self.last_year))

    def holds(self, day: str) -> Column:
        """Return whether the date in column `day` falls within the period."""
        return col(day).between(self.first_day, self.last_day)


LOAD_PERIOD = Period(2015, 2026)
