"""Clean up and reconcile product-configuration data with Spark.

The library deduplicates ("squashes") configuration rules, partitions bulk extracts by product
family and compares item records across systems field by field.
"""

from rulefold.model import AIR, CSER, RuleKind
from rulefold.operators.rule_lines import RuleTables
from rulefold.sinks.target import Target

__all__ = ["AIR", "CSER", "RuleKind", "RuleTables", "Target"]
