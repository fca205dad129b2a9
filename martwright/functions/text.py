"""Whitespace trimming, column name standardization and null token handling."""

from collections.abc import Sequence

from martwright.functions.expressions import literal

# Unicode whitespace and the separators U+001C to U+001F. Excludes zero-width spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Strings that spreadsheets and exports use for missing values in CSV and XML.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: str) -> str:
    """Trim all leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020.

    Most values start and end with visible ASCII characters. Checking the first and last bytes as a fast path
    is several times cheaper than trimming by a set of characters.
    """
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def standardize_name(name: str) -> str:
    """Trim and lowercase a column name, and replace each space with an underscore."""
    return name.strip(WHITE_SPACE).lower().replace(" ", "_")


def to_standard_name(text: str) -> str:
    """Return the SQL equivalent of :func:`standardize_name`, for names stored as data, such as file headers."""
    return f"replace(lower({strip(text)}), ' ', '_')"


def null_if_token(text: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace the value with null if it exactly matches one of ``tokens``, without trimming."""
    if not tokens:
        return text
    return f"if({text} IN ({', '.join(map(literal, tokens))}), NULL, {text})"


def fingerprint(*values: str) -> str:
    """Return a 32-byte SHA-256 digest of the combined values. Nulls and empty strings hash differently."""
    return f"unhex(sha2(to_json(struct({', '.join(values)})), 256))"
