"""Default accounting conventions, used by jobs unless the caller overrides them."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The company name that identifies a workbook's consolidated total.
CONSOLIDATED = "All Locations"

# Absolute tolerance for comparing two exact sums.
TOLERANCE = Decimal("0.000001")

# A trial balance is overdue if it arrives more than this many days after its reporting date.
DUE_DAYS = 15


@dataclass(frozen=True)
class AccountRange:
    """An inclusive range of account numbers to load."""

    low: int
    high: int

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"the account range {self.low}..{self.high} is empty")

    def holds(self, column: str = "account_number") -> Column:
        """Return a predicate that is true for accounts in the range and null for null accounts."""
        return F.col(column).between(self.low, self.high)


# Income and expense accounts. Balance sheet accounts are numbered below this range, memo accounts above it.
PROFIT_AND_LOSS = AccountRange(40000, 100000)
