"""Parse and build file names. Paths are relative to their folder; extensions are case-sensitive."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV = ".csv"
XLSX = ".xlsx"
# Suffix between the ticker and the extension in a price file name.
PRICE_FILE_MARKER = "_technicals"


def is_top_level(path: Column, ending: str) -> Column:
    """Check that the file is not in a subfolder and has the extension ``ending``."""
    return ~path.contains("/") & path.endswith(ending)


def ticker_from_path(path: Column, ending: str = CSV) -> Column:
    """Extract the ticker from a price file name, or an empty string if the name doesn't match."""
    return F.regexp_extract(
        path, rf"(?:\A|/)([^/]+){PRICE_FILE_MARKER}{re.escape(ending)}\z", 1
    )


def price_file_name(ticker: Column) -> Column:
    """Build the price file name for a ticker."""
    return F.concat(ticker, F.lit(PRICE_FILE_MARKER + CSV))


def fits_file_name(ticker: Column) -> Column:
    """Check that a ticker is safe in a file name: 1 to 200 bytes, no slash or control character."""
    return F.octet_length(ticker).between(1, 200) & ~ticker.rlike(r"[/\p{Cc}]")


def company_from_path(path: Column, ending: str = CSV) -> Column:
    """Extract the company from a statement file name, stripping any copy suffix like `` (1)``."""
    return F.regexp_replace(path, rf"(?: \([0-9]+\))?{re.escape(ending)}\z", "")


def csv_name(workbook_path: Column) -> Column:
    """Return the output CSV file name for a workbook."""
    return F.regexp_replace(workbook_path, rf"{re.escape(XLSX)}\z", CSV)
