"""Hash-based expressions for deterministic random numbers and table checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, xxhash64


def seeded_randint(key: Column | str, max_value: int, seed: int) -> Column:
    """Return a uniform integer in [1, ``max_value``]. Unlike ``rand``, it is stable on retry."""
    if max_value < 1:
        raise ValueError(f"cannot draw from {max_value} choices")
    return pmod(xxhash64(lit(seed).cast("long"), key), lit(max_value)) + 1


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate the given columns into a checksum that is independent of row order."""
    # xxhash64 skips nulls, so without the flags a value could move to another column undetected.
    null_flags = [isnull(column) for column in columns]
    return F.sum(xxhash64(*columns, *null_flags).cast("decimal(28,0)"))
