"""Date parsing and truncation, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr, as_column, case_when

# Reject year zero, which Spark's cast would otherwise accept.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
_ENGLISH_DATE_PATTERN = rf"^[A-Za-z]{{3,9}} \d\d?, {_YEAR_PATTERN}\z"


def month_start(day: Expr) -> Column:
    """Return the first day of the month. Group by this, then format with ``month_label``."""
    return F.trunc(as_column(day), "month")


def month_label(day: Expr) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(as_column(day), "yyyy-MM")


def week_start(day: Expr) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(as_column(day), "week")


def parse_iso_day(text: Expr) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_sheet_day(text: Expr) -> Column:
    """Parse a spreadsheet date (``yyyy-MM-dd`` or ``d/M/yyyy``), returning null if invalid."""
    text = as_column(text)
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date")
    ).otherwise(parse_iso_day(text))


def epoch_to_local_date(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp).cast(
        "date"
    )


def parse_feed_date(text: Expr, time_zone: str) -> Column:
    """Parse a date in any supported ad API format, returning null if invalid.

    Strings starting with an ISO date use that date and ignore any offset. Epoch seconds (10 digits)
    and milliseconds (13) are converted to ``time_zone``. Dates like ``Sep 7, 2026`` are also supported.
    """
    text = as_column(text)
    prefix = F.substring(text, 1, 10)
    english_date = F.ifnull(
        F.try_to_date(text, "MMM d, yyyy"), F.try_to_date(text, "MMMM d, yyyy")
    )
    return case_when(
        [
            (text.rlike(_ISO_DATE_PATTERN), prefix.try_cast("date")),
            (
                text.rlike(r"^\d{10}(\d{3})?\z"),
                epoch_to_local_date(prefix.try_cast("bigint"), time_zone),
            ),
            (text.rlike(_ENGLISH_DATE_PATTERN), english_date),
        ]
    )


def parse_first_valid_date(candidates: Iterable[Expr], time_zone: str) -> Column:
    """Return the date from the first candidate that ``parse_feed_date`` can parse."""
    return F.coalesce(
        *(parse_feed_date(candidate, time_zone) for candidate in candidates)
    )


def is_stale(latest_date: Expr, today: Expr) -> Column:
    """Check whether a feed is stale: its latest date is null (no rows) or earlier than yesterday."""
    return F.ifnull(
        F.datediff(as_column(today), as_column(latest_date)) > 1, F.lit(True)
    )
