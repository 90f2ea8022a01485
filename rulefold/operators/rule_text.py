"""Serialize and parse rules as single-line delimited text for display, search and exchange."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.model import RuleKind
from rulefold.operators.ordering import concat_in_order
from rulefold.operators.rule_lines import RuleTables, build_rule_lines

# Delimiters of the text format, and the placeholder that other tools write for a missing cell.
CELL_SEPARATOR = ";"
LINE_SEPARATOR = "|"
MISSING_CELL = "nan"


def render_rules(tables: RuleTables) -> DataFrame:
    """Serialize each rule instance to a ``rule_text`` string.

    The format has no escaping, so a text with a delimiter inside a cell is marked ``ambiguous``.
    """
    key = tables.instance_key
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tables.content]
    lines = (
        build_rule_lines(tables)
        .withColumn("seq", F.col("seq").try_cast("bigint"))
        .withColumn("rule_text", F.concat_ws(CELL_SEPARATOR, *cells))
    )
    texts = concat_in_order(lines, key, "line_no", "rule_text", LINE_SEPARATOR)
    text_without_delimiters = F.translate(
        "rule_text", CELL_SEPARATOR + LINE_SEPARATOR, ""
    )
    delimiter_count = F.length("rule_text") - F.length(text_without_delimiters)
    return texts.select(
        *key,
        "rule_text",
        F.col("entries").alias("line_count"),
        (delimiter_count >= F.col("entries") * len(cells)).alias("ambiguous"),
    )


def parse_rule_texts(texts: DataFrame, kind: RuleKind) -> DataFrame:
    """Parse each instance's ``rule_text`` into lines with named string columns.

    A line with the wrong number of cells has ``well_formed`` set to false and null content columns.
    """
    lines = texts.select(
        *kind.key,
        F.posexplode(F.split("rule_text", re.escape(LINE_SEPARATOR))).alias(
            "line_no", "piece"
        ),
    ).withColumn("cells", F.split("piece", CELL_SEPARATOR))
    well_formed = F.size("cells") == len(kind.content)
    columns = []
    for position, name in enumerate(kind.content):
        cell = F.get("cells", position)
        normalized_cell = F.when(cell == MISSING_CELL, "").otherwise(cell)
        columns.append(F.when(well_formed, normalized_cell).alias(name))
    return lines.select(
        *kind.key,
        F.col("line_no").cast("bigint"),
        well_formed.alias("well_formed"),
        *columns,
    )
