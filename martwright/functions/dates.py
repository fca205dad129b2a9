"""Durations and calendar attributes for ``timestamp_ntz`` values, independent of time zone and locale."""

from datetime import datetime, timezone

from martwright.functions.expressions import literal

MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

SECONDS_PER = {"second": 1, "hour": 3600, "day": 86400}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as recorded in lineage and the run ledger."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def elapsed(unit: str, start: str, end: str) -> str:
    """Return the whole seconds, hours or days from ``start`` to ``end``, floored so that -1 hour gives -1 day.

    Neither built-in does this: ``datediff`` counts date boundaries and ``timestampdiff`` truncates towards zero.
    """
    return (
        f"floor(double(cast({end} - {start} AS decimal(18,6))) / {SECONDS_PER[unit]})"
    )


def month_start(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'month')"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return f"(cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def month_name(timestamp: str) -> str:
    return f"elt(month({timestamp}), {', '.join(map(literal, MONTH_NAMES))})"


def weekday_name(timestamp: str) -> str:
    return f"elt(weekday({timestamp}) + 1, {', '.join(map(literal, WEEKDAY_NAMES))})"
