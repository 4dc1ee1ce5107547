"""Financial statement layout: a header with ten periods, followed by 46 line items."""

from typing import NamedTuple

HEADER_LABEL = "Report Date"
PERIOD_COUNT = 10
QUARTERLY_SECTION = "quarterly_income"

# Labels of lines 2 to 47 in file order, grouped by section. Section names are not in the files.
SECTIONS = {
    "annual_income": [
        "Sales",
        "Raw Material Cost",
        "Change in Inventory",
        "Power and Fuel",
        "Other Mfr. Exp",
        "Employee Cost",
        "Selling and admin",
        "Other Expenses",
        "Other Income",
        "Depreciation",
        "Interest",
        "Profit before tax",
        "Tax",
        "Net profit",
        "Dividend Amount",
    ],
    QUARTERLY_SECTION: [
        "Sales",
        "Expenses",
        "Other Income",
        "Depreciation",
        "Interest",
        "Profit before tax",
        "Tax",
        "Net profit",
        "Operating Profit",
    ],
    "liabilities": [
        "Equity Share Capital",
        "Reserves",
        "Borrowings",
        "Other Liabilities",
        "Total",
    ],
    "assets": [
        "Net Block",
        "Capital Work in Progress",
        "Investments",
        "Other Assets",
        "Total",
    ],
    "balance_notes": [
        "Receivables",
        "Inventory",
        "Cash & Bank",
        "No. of Equity Shares",
        "New Bonus Shares",
        "Face value",
    ],
    "cash_flow": [
        "Cash from Operating Activity",
        "Cash from Investing Activity",
        "Cash from Financing Activity",
        "Net Cash Flow",
    ],
    "market": ["PRICE:", "Adjusted Equity Shares in Cr"],
}


class Line(NamedTuple):
    """A line item, keyed by section and label because labels such as ``Sales`` occur twice."""

    section: str
    item: str

    @property
    def number(self) -> int:
        """The line number in the file, where the header is line 1."""
        return LINES.index(self) + FIRST_LINE


LINES = [Line(section, item) for section, items in SECTIONS.items() for item in items]
FIRST_LINE = 2
LAST_LINE = FIRST_LINE + len(LINES) - 1


def get_section_lines(section: str) -> list[Line]:
    """Return a section's line items in file order."""
    return [line for line in LINES if line.section == section]
