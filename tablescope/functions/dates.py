"""Date ranges, parsing and labels that do not depend on the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` to `end`, inclusive. The end must be after the start."""

    start: date
    end: date

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(
                f"The end date {self.end} must be after the start date {self.start}"
            )

    @classmethod
    def of(cls, start: str, end: str) -> "DateRange":
        """Create a range from two ISO date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.end - self.start).days + 1

    def covers(self, date_col: ColumnOrName) -> Column:
        """Check whether a date or timestamp column falls within the range."""
        return column(date_col).cast("date").between(self.start, self.end)


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a string as a local timestamp, discarding any time zone, or return null if invalid."""
    return column(text).try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date using a Spark datetime pattern such as `M-d-yyyy`, or return null if it does not match."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(column(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(utc_timestamp) / 86_400).cast("int")
    )


def dated_label(name_col: ColumnOrName, date_col: ColumnOrName) -> Column:
    """Format a label as `name (YYYY-MM-DD)`, or return null if either input is null."""
    return F.concat(
        column(name_col),
        F.lit(" ("),
        column(date_col).cast("date").cast("string"),
        F.lit(")"),
    )
