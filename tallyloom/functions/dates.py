"""Date parsing. Ledgers store dates as MM/dd/yyyy strings; invalid dates parse to null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

DATE_PATTERN = "MM/dd/yyyy"


@dataclass(frozen=True)
class DateRule:
    """Date parsing options: the source `column`, the `pattern` for strings, and whether invalid values raise."""

    column: str = "date_text"
    pattern: str = DATE_PATTERN
    fail_if_unreadable: bool = False

    def day(self, df: DataFrame) -> Column:
        """Return each row's date. Date and timestamp columns are cast without parsing."""
        source = F.col(self.column)
        if isinstance(
            df.select(source).schema[0].dataType,
            (DateType, TimestampType, TimestampNTZType),
        ):
            return source.cast("date")
        parsed = (
            parse_date_strict(self.column)
            if self.pattern == DATE_PATTERN
            else F.try_to_date(source, self.pattern)
        )
        if not self.fail_if_unreadable:
            return parsed
        return F.coalesce(
            parsed,
            F.when(
                source.isNotNull(),
                F.raise_error(F.concat(F.lit("unreadable date: "), source)),
            ),
        )


LEDGER_DATES = DateRule()


def parse_date_strict(column: str = "date_text") -> Column:
    """Parse exactly MM/dd/yyyy, with ASCII digits and no surrounding characters. Year 0000 is invalid."""
    return F.expr(
        rf"""IF(`{column}` RLIKE r'\A[0-9]{{2}}/[0-9]{{2}}/(?!0000)[0-9]{{4}}\z',
                try_cast(concat_ws('-', substr(`{column}`, 7, 4), substr(`{column}`, 1, 2),
                                        substr(`{column}`, 4, 2)) AS date),
                NULL)"""
    )


def parse_date_lenient(column: str = "date_text") -> Column:
    """Parse MM/dd/yyyy and unambiguous variants: surrounding spaces, unpadded month or day, ISO dates at midnight."""
    trimmed = F.trim(column)
    us_pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    iso_pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
    iso = F.when(
        trimmed.rlike(us_pattern), F.regexp_replace(trimmed, us_pattern, "$3-$1-$2")
    )
    return iso.when(trimmed.rlike(iso_pattern), trimmed).try_cast("date")


def month_number(column: str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.expr(f"year(`{column}`) * 12 + month(`{column}`) - 1")


def parse_month_start(column: str = "date_text") -> Column:
    """Parse a date string and truncate it to the first day of the month."""
    return F.trunc(parse_date_strict(column), "month")
