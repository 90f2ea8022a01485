"""Column expressions that parse CSV text into records and cells.

Quoting follows RFC 4180. As in spreadsheets, a quote that does not start its cell is a literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
_QUOTED_CELL_PREFIX = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# A quoted cell must be closed, and may contain line breaks only if it ends at its closing quote.
_CLOSED_CELL = (
    rf'(?:{_QUOTED_CELL_PREFIX}"(?=,|\z)|(?:"(?:[^"\n]++|"")*+"|(?!"))[^,]*+)'
)
_RECORD = rf"(?=[^\r\n]|\r(?!\n)){_CELL}(?:,{_CELL})*+"


def first_record(text: Column) -> Column:
    """Return the first record of a file, or null if it has only empty lines."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_records(text: Column) -> Column:
    """Split a file into records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells; return null if it has an unclosed quote."""

    def unquote(cell: Column) -> Column:
        is_quoted = cell.startswith('"') & cell.endswith('"')
        inner = F.substring(cell, 2, F.length(cell) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            cell
        )

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    fast_path = F.when(~record.contains('"'), F.split(record, ","))
    return fast_path.when(~has_unclosed_quote(record), F.transform(raw_cells, unquote))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record starting on this line continues on the next line."""
    return line.rlike(rf"\A(?:{_CELL},)*+{_QUOTED_CELL_PREFIX}\z")


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unclosed quote, which extends the record to the next quote or end of file."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )
