"""Rule kind definitions (AIR and CSER), item source names and column names."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each rule column to its header in extract files and workbooks.
RULE_HEADERS = {
    "item_number": "Item Number",
    "rule_no": "Rule #",
    "line_type": "L T",
    "seq": "SEQ #",
    "and_or": "And /Or",
    "def_rel": "Def. Rel.",
    "parent_segment": "Parent Sgmt",
    "select_value": "Select Value",
    "segment_value": "Segment Value",
    "second_item_number": "2nd Item Number",
    "table_name": "Table Name",
    "derived_calculation": "Derived Calculation",
    "ext_program_id": "Ext Program ID",
    "branch_plant": "Branch Plant",
    "description": "Description",
    "date_updated": "Date Updated",
}

# Sheet names in a family workbook.
RULES_SHEET = "Rules"
VALUES_SHEET = "Values"

# Source systems for item records, and the stocking type that marks a record as obsolete.
MASTER = "master"
MACP = "macp"
SAR100 = "sar100"
ITEM_SOURCES = (MASTER, MACP, SAR100)
OBSOLETE = "O"


@dataclass(frozen=True)
class RuleKind:
    """Schema and output layout for one kind of configuration rule.

    Attributes:
        name: Name of the kind, also used for its delivery and output folders.
        key: Columns that identify a rule instance (one item's copy of a rule).
        content: Columns that make up the rule body, in report order.
        lineage: Columns that record which items use a squashed rule, in report order.
        sheet_line_types: Line types that each get their own sheet. If empty, one sheet is used.
    """

    name: str
    key: tuple[str, ...]
    content: tuple[str, ...]
    lineage: tuple[str, ...]
    sheet_line_types: tuple[str, ...] = ()

    @property
    def line_key(self) -> list[str]:
        """Join key between the values table and the rule lines."""
        return [*self.key, "seq", "parent_segment"]

    @property
    def rule_columns(self) -> list[str]:
        """Required columns of the rules table."""
        return [
            c for c in dict.fromkeys(self.key + self.content) if c != "segment_value"
        ]

    @property
    def value_columns(self) -> list[str]:
        """Required columns of the values table."""
        return [*self.line_key, "segment_value"]

    @property
    def rules_table(self) -> str:
        return f"{self.name.lower()}_rules"

    @property
    def values_table(self) -> str:
        return f"{self.name.lower()}_values"

    def sheet(self) -> Column:
        """Return the output sheet name for a squashed line, or null if its line type has none."""
        if not self.sheet_line_types:
            return F.lit(f"{self.name} Rules")
        line_type = F.col("line_type")
        return F.when(
            line_type.isin(*self.sheet_line_types), F.concat(line_type, F.lit(" Rules"))
        )


# Columns are listed in the order that consumers of the squashed sheets expect.
AIR = RuleKind(
    name="AIR",
    key=("item_number", "rule_no", "line_type"),
    content=(
        "line_type",
        "seq",
        "and_or",
        "def_rel",
        "parent_segment",
        "select_value",
        "segment_value",
        "second_item_number",
        "table_name",
        "derived_calculation",
        "ext_program_id",
    ),
    lineage=("first_part", "rule_numbers", "part_numbers", "number_of_appearances"),
    sheet_line_types=("P", "C"),
)

CSER = RuleKind(
    name="CSER",
    key=("item_number", "rule_no"),
    content=(
        "seq",
        "and_or",
        "parent_segment",
        "def_rel",
        "select_value",
        "segment_value",
    ),
    lineage=("first_part", "part_numbers", "rule_numbers", "number_of_appearances"),
)

RULE_KINDS = (AIR, CSER)


def require_columns(df: DataFrame, columns: list[str], table_label: str) -> None:
    """Fail fast with a ValueError naming ``table_label`` if ``df`` lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"{table_label} lacks the required columns: {', '.join(missing)}"
        )
