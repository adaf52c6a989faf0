"""Deterministic pseudorandom values as column expressions.

Each value is a hash of the seed, the random variable's name and the row key. Unlike `rand`, it doesn't depend
on row order or partitioning, so task retries and different clusters produce the same data.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError

_DOUBLE_BITS = 53


@dataclass(frozen=True, eq=False)
class RowRandomGenerator:
    """Generate independent random values per distinct `row` key; `scope` keeps them independent across tables."""

    seed: int
    scope: str
    row: Column

    def bits(self, name: str) -> Column:
        digest = hashlib.sha256(f"{self.seed}/{self.scope}/{name}".encode()).digest()
        return F.xxhash64(F.lit(int.from_bytes(digest[:8], signed=True)), self.row)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniform random integer in [low, high]."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def hundredths(self, name: str, low: float, high: float) -> Column:
        """Return a uniform random number in [low, high) with two decimal places."""
        cents = self.integer(name, round(low * 100), round(high * 100) - 1)
        return cents.cast("decimal(16,0)") * F.expr("0.01")

    def fraction(self, name: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return (
            F.shiftrightunsigned(self.bits(name), 64 - _DOUBLE_BITS)
            * 2.0**-_DOUBLE_BITS
        )

    def chance(self, name: str, probability: float) -> Column:
        if not 0 <= probability <= 1:
            raise InvalidOptionError(f"{probability} isn't a probability.")
        return self.fraction(name) < probability

    def choice(self, name: str, values: Sequence) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def day(self, name: str, start: date, end: date) -> Column:
        """Return a uniform random date in [start, end)."""
        return F.date_add(
            F.lit(start), self.integer(name, 0, (end - start).days - 1).cast("int")
        )

    def clock_time(self, name: str) -> Column:
        """Return a uniform random time of day formatted as HH:MM."""
        hour = self.integer(f"{name}/hour", 0, 23)
        minute = self.integer(f"{name}/minute", 0, 59)
        return F.concat_ws(
            ":",
            F.lpad(hour.cast("string"), 2, "0"),
            F.lpad(minute.cast("string"), 2, "0"),
        )
