"""Load the family catalog from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.encodings import UTF_8
from rulefold.functions.text import empty_to_null
from rulefold.session import materialize
from rulefold.sources.csv_files import (
    CsvFiles,
    header_status,
    has_unique_required_names,
    find_rejects,
)

# Maps each catalog column to its CSV header.
CATALOG_HEADERS = {
    "item_number": "Item Number",
    "configured_family": "Configured Family",
}


def load_catalog(
    spark: SparkSession, path_glob: str, encoding: str = UTF_8
) -> DataFrame:
    """Load each ``item_number`` and its ``configured_family`` as raw strings.

    Skipping a record would silently drop an item's rules from the split, so any rejected file or
    record raises an error.
    """
    has_valid_header = has_unique_required_names(
        "header", F.lit([*CATALOG_HEADERS.values()])
    )
    files = CsvFiles.from_wildcard(spark, path_glob, encoding)
    files = files.with_columns(status=header_status(has_valid_header))
    first_reject = find_rejects(files, "file_name").first()
    if first_reject:
        raise ValueError(
            f"catalog file {first_reject.file_name} cannot be used: {first_reject.reason}"
        )
    columns = [
        empty_to_null(
            F.element_at("cells", F.array_position("header", header).cast("int"))
        ).alias(name)
        for name, header in CATALOG_HEADERS.items()
    ]
    return materialize(files.records().select(*columns))
