"""Column helpers: missing-value rules, zone-free time arithmetic and run-name parsing.

Everything here returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
HOUR_MICROS = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: map it to NULL so aggregates skip it (``avg`` would propagate NaN)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_infinite(c) -> Column:
    c = col(c)
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def is_missing(c) -> Column:
    """NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def ntz_epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ read as UTC, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(c))


def hour_floor(c) -> Column:
    """Start of the hour [h, h+1) holding a TIMESTAMP_NTZ, as TIMESTAMP_NTZ (no zone involved)."""
    micros = ntz_epoch_micros(c)
    hours = F.floor(micros / F.lit(HOUR_MICROS)).cast("long")
    return F.timestamp_add("HOUR", hours, F.expr(EPOCH_NTZ))


def epoch_millis_to_ts(c) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant at millisecond precision."""
    return F.timestamp_millis(col(c))


# A run version is an optional sign followed by digits that fit a signed 64-bit integer.
VERSION_PATTERN = r"^[+-]?[0-9]+\z"


def parse_run_version(name, base: str) -> Column:
    """Version number after the last ' v' of a run name that starts with ``base``; NULL otherwise.

    The name must start with the base exactly (so 'Base Extra v9' counts) and contain ' v'; the
    text after the last ' v' must be an optional sign and digits fitting a signed 64-bit integer.
    """
    name = col(name)
    tail = F.substring_index(name, " v", -1)
    ok = name.startswith(base) & name.contains(" v") & tail.rlike(VERSION_PATTERN)
    return F.when(ok, tail.try_cast("long"))


def format_run_name(base: str, version) -> Column:
    """Canonical run name: base, ' v', the version in plain decimal."""
    return F.concat(F.lit(base + " v"), col(version).cast("string"))
