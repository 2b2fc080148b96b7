"""Row hashes and order-independent content digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
        )
    )


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent digest string: the row count and the sum of row hashes."""
    return F.concat_ws(
        ":",
        F.expr("string(count(*))"),
        F.sum(row_hash(*columns).cast("decimal(28,0)")).cast("string"),
    )
