"""Row fingerprints: XXH64 with seed 0 over the column values joined by U+001F, treating nulls as empty strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapsync.functions.cells import concat_cells

CELL_SEPARATOR = "\x1f"

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash. This value hashes
# to 0 under seed 42, so the next argument gets the standard seed-0 digest that other XXH64 libraries compute.
_SEED_RESET = -365884300664092260


def fingerprint(cells: Iterable[Column | str]) -> Column:
    """Compute the 8-byte fingerprint of string columns as a signed big-endian integer."""
    return F.xxhash64(
        F.lit(_SEED_RESET), concat_cells(cells, CELL_SEPARATOR, null_as="")
    )


def to_hex(digest: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.translate(F.lpad(F.hex(digest), 16, "0"), "ABCDEF", "abcdef")


def from_hex(hex_digest: Column | str) -> Column:
    """Parse 16 hex digits into a fingerprint."""
    return F.conv(hex_digest, 16, -10).cast("bigint")


def is_sampled(value: Column | str, fraction: float, seed: str) -> Column:
    """Return true for approximately `fraction` of all values. Sampling is deterministic given the value and seed."""
    n_buckets = 1 << 40
    return F.pmod(F.xxhash64(F.lit(seed), value), F.lit(n_buckets)) < int(
        fraction * n_buckets
    )
