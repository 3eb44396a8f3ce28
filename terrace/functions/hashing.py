"""Deterministic hashes of values and rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions.names import quote_all


def sha256_hex(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of the unnormalized UTF-8 bytes, preserving nulls."""
    return F.sha2(text.cast("string"), 256)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash of ``columns``. All NaNs hash equally, as do 0 and -0."""
    # Spark's hash skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in quote_all(columns))
    return F.expr(f"xxhash64({seed}, {hash_args})")


def hex_digits(number: Column) -> Column:
    """Format a 64-bit integer as 16 zero-padded hex digits."""
    return F.lpad(F.hex(number), 16, "0")
