"""Type coercion for raw strings. Unparseable values become null and never fail the job.

Spark's casts are too permissive for source data (they accept ``12d``, ``NaN``, a bare year or a time zone
suffix), so values are validated against a regex first. Leading and trailing whitespace is always allowed.
"""

from martwright.functions.expressions import literal
from martwright.functions.text import WHITE_SPACE

_PADDING = f"[{WHITE_SPACE}]*+"
_YEARS_1678_TO_2261 = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_TIME = _YEARS_1678_TO_2261 + r"-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = _PLAIN_NUMBER + r"(?:[eE][+-]?\d++)?"

EPOCH_UNITS_PER_SECOND = {
    "epoch_seconds": 1,
    "epoch_millis": 10**3,
    "epoch_micros": 10**6,
    "epoch_nanos": 10**9,
}


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def _extract_if_matches(text: str, pattern: str) -> str:
    """Return the trimmed text if it matches ``pattern``, otherwise an empty string, which fails the later cast."""
    padded_pattern = rf"\A{_PADDING}({pattern}){_PADDING}\z"
    return f"if({_matches(text, pattern)}, {text}, regexp_extract({text}, {literal(padded_pattern)}))"


def to_time(text: str, time_format: str | None = None) -> str:
    """Parse a string as ``timestamp_ntz``, independently of other rows and of the session time zone.

    The default format is ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS`` with up to
    six fractional digits; placeholder years such as 0000 and 9999 are rejected. Other formats must be specified
    in ``time_format``, as a Spark datetime pattern or a key of ``EPOCH_UNITS_PER_SECOND``.
    """
    if time_format is None:
        return f"try_cast({_extract_if_matches(text, _TIME)} AS timestamp_ntz)"
    if time_format in EPOCH_UNITS_PER_SECOND:
        epoch_value = (
            f"try_cast({_extract_if_matches(text, _PLAIN_NUMBER)} AS decimal(26,6))"
        )
        seconds = f"try_cast({epoch_value} / {EPOCH_UNITS_PER_SECOND[time_format]} AS decimal(16,6))"
        return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds}))"
    parse_args = f"btrim({text}, {literal(WHITE_SPACE)}), {literal(time_format)}"
    return f"if(try_to_timestamp({parse_args}) IS NULL, NULL, to_timestamp_ntz({parse_args}))"


def to_number(text: str) -> str:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = f"try_cast({_extract_if_matches(text, _NUMBER)} AS double)"
    return f"nullif(nullif({number}, double('Infinity')), double('-Infinity'))"


def to_money(text: str) -> str:
    """Cast a string directly to ``decimal(18,2)``, not via a double, rounding half away from zero."""
    # Check the magnitude first: an extreme exponent would make the decimal cast build a billion-digit number.
    magnitude = f"abs(try_cast({_extract_if_matches(text, _NUMBER)} AS double))"
    numeric_text = f"""CASE
        WHEN {_matches(text, _PLAIN_NUMBER)} THEN {text}
        WHEN {magnitude} < 0.001 THEN '0'
        WHEN {magnitude} < 1e17 THEN {_extract_if_matches(text, _NUMBER)}
    END"""
    return f"try_cast({numeric_text} AS decimal(18,2))"
