"""Column functions that clean report cells: names, money, percents, dates.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
codegen. Parsers come in pairs: ``parse_x`` gives the value (null when the
text does not parse) and ``x_ok`` tells a null input (fine) from a text that
does not parse (a page error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number, optionally signed, with optional thousands separators.
WHOLE_RE = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
# A decimal number with optional thousands separators.
GROUPED_DECIMAL_RE = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]*)?$|^[+-]?\.[0-9]+$"

# Texts that stand for a missing value in extracted report cells, matched
# exactly after trimming.
MISSING_MARKERS = ["N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]

# Longest text kept in a published text column.
MAX_TEXT_CHARS = 255


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(header: str) -> str:
    """``Prem/Width`` -> ``prem_width``: space and ``/`` become ``_``, then lower case."""
    return header.replace(" ", "_").replace("/", "_").lower()


def normalize_name_col(c) -> Column:
    """Column form of :func:`normalize_name`."""
    return F.lower(F.translate(_col(c), " /", "__"))


def truncate_text(c, n: int = MAX_TEXT_CHARS) -> Column:
    """First ``n`` characters, counted as Unicode code points; null stays null."""
    return F.substring(_col(c), 1, n)


def null_missing_markers(c) -> Column:
    """Null for the textual missing-value markers; any other text unchanged."""
    c = _col(c)
    return F.when(c.isin(MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_RE), text.cast("double"))


def parse_currency(c) -> Column:
    """``$1,234.50`` -> 1234.5 and ``-$3.10`` -> -3.1; null if it does not parse."""
    return _decimal(F.translate(_col(c), "$,", ""))


def parse_percent(c) -> Column:
    """``14%`` -> 14.0 (percent units, not a fraction); null if it does not parse."""
    return _decimal(F.translate(_col(c), "%", ""))


def parse_whole(c) -> Column:
    """``1,234`` -> 1234 as a long; null if it is not a whole number."""
    digits = F.translate(_col(c), ",", "")
    return F.when(digits.rlike(WHOLE_RE), digits.try_cast("bigint"))


def parse_date_month_first(c) -> Column:
    """``9/1/2026``, ``09/01/2026`` or ``2026-09-01`` -> a date; anything else null.

    Month first, four-digit year; impossible dates such as ``2/30/2026`` do
    not parse. Day-first reading is never tried.
    """
    c = _col(c)
    mdy = F.regexp_extract(c, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 0) != ""
    iso = F.regexp_extract(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", 0) != ""
    return F.when(mdy, F.try_to_date(c, "M/d/yyyy")).when(
        iso, F.try_to_date(c, "yyyy-MM-dd")
    )


def midnight_utc(date_col) -> Column:
    """A date as the instant of its midnight in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("bigint") * F.lit(86400))


def parse_expiry(c) -> Column:
    """Expiry text -> that calendar day at 00:00 UTC, as a timestamp."""
    return midnight_utc(parse_date_month_first(c))


def parsed_ok(text, parsed: Column) -> Column:
    """True when the text is null or it parsed; false for a text that did not."""
    return _col(text).isNull() | parsed.isNotNull()


def nan_to_null(c) -> Column:
    """NaN becomes null so that it fails every comparison, as a missing value does."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )


# Earnings cell of the report tables: "MM/dd/yyyy (<days ahead>) <AM, PM or -->".
REPORT_EARNINGS_RE = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}) \(([0-9]+)\) (AM|PM|--)$"


def report_earnings_date(c) -> Column:
    """The date of a report's earnings cell; null for an empty or other text."""
    c = _col(c)
    return F.when(c.rlike(REPORT_EARNINGS_RE), F.try_to_date(F.regexp_extract(c, REPORT_EARNINGS_RE, 1), "MM/dd/yyyy"))


def report_earnings_session(c) -> Column:
    """``AM``, ``PM`` or ``--`` of a report's earnings cell whose date parses."""
    c = _col(c)
    return F.when(report_earnings_date(c).isNotNull(), F.regexp_extract(c, REPORT_EARNINGS_RE, 3))
