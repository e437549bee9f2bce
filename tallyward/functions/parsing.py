"""Strict parsers for numbers and dates in raw feeds. Malformed input yields null instead of an error.

Spark's built-in casts are too lenient for raw feeds: they accept ``NaN``, ``12d`` and ``2024-1-5 junk``.
"""

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_FULL_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_PARTIAL_DATE_PATTERN = r"^(?!0000)\d{4}(?:-\d\d-\d\d(?=T|\z)|(?:-\d\d)?\z)"
_SECONDS_PER_DAY = 86_400


def number(text: str) -> str:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces.

    Malformed values are nulled before the cast, which would otherwise throw and catch an exception for each one.
    """
    value = f"double(if(string({text}) RLIKE r'{_NUMBER_PATTERN}', {text}, NULL))"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def full_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return f"if(string({text}) RLIKE r'{_FULL_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def partial_date(text: str) -> str:
    """Parse a FHIR date (yyyy, yyyy-MM or yyyy-MM-dd). Month and day default to 1, and any time is ignored."""
    return f"try_cast(regexp_substr({text}, r'{_PARTIAL_DATE_PATTERN}') AS DATE)"


def truncate_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MM')"


def month_number(date: str) -> str:
    """Return a month index that is continuous across years, for computing month differences."""
    return f"(12 * year({date}) + month({date}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
