"""Column expressions for parsing and normalizing raw text cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def decimal_value(text: Column) -> Column:
    """Parse a plain decimal such as ``10`` or ``-2.50`` as a double; null for other text."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def whole_part(text: Column) -> Column:
    """Return the integer part of a plain decimal without precision loss; null for other text."""
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def canonical_decimal(text: Column) -> Column:
    """Return the canonical string for a plain decimal of any length; null for other text."""
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    digits = F.ltrim(F.when(text.contains("."), trimmed).otherwise(text), F.lit("-0"))
    sign = F.when(text.startswith("-") & (digits != ""), "-").otherwise("")
    leading_zero = F.when(F.left(digits, F.lit(1)).isin("", "."), "0").otherwise("")
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN), F.concat(sign, leading_zero, digits)
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, leaving characters such as ``ß`` unchanged."""
    return F.translate(text, _LOWER_CASE, _LOWER_CASE.upper())


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and normalize case and number format."""
    trimmed = F.trim(text)
    return F.coalesce(canonical_decimal(trimmed), F.upper(trimmed))


def loose_key(item_number: Column) -> Column:
    """Build a match key that tolerates retyping: uppercase alphanumerics, no leading zeros."""
    alphanumeric = F.regexp_replace(item_number, "[^A-Za-z0-9]", "")
    return F.regexp_replace(F.upper(alphanumeric), r"\A0+", "")


def header_code(header: Column) -> Column:
    """Extract the code after the last space of a Master header such as ``Unit Cost U22``."""
    return F.substring_index(header, " ", -1)


def header_field(header: Column) -> Column:
    """Extract the field name before the last space of a Master header; empty if it has no space."""
    return F.left(header, F.length(header) - F.length(header_code(header)) - 1)
