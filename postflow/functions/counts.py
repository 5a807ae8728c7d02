"""Follower counts such as '25k' or '3M' as whole numbers.

``parse_count_exact`` is the intended rule and the default: plain numbers are
kept, fractions are scaled before rounding down, and the result is BIGINT.
``parse_count_compat`` reproduces the original text-substitution conversion,
losses included, as a 32-bit INT, for comparison with outputs made by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optional point and digits, optional case-sensitive k/M suffix; ASCII blanks around.
_EXACT = r"^\s*([0-9]+)(?:\.([0-9]+))?([kM]?)\s*\z"
# What the original conversion could cast: sign, digits, optional point and digits.
_COMPAT = r"^\s*([+-]?)([0-9]+)(?:\.[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count_exact(text: Column | str) -> Column:
    """'25k' -> 25000, '1.2345k' -> 1234, '250' -> 250, '3000M' -> 3000000000; else NULL."""
    c = _col(text)
    whole = F.regexp_extract(c, _EXACT, 1)
    frac = F.regexp_extract(c, _EXACT, 2)
    suffix = F.regexp_extract(c, _EXACT, 3)
    # Six fraction digits decide floor(x * multiplier) exactly for multipliers up to 10^6.
    number = F.concat(whole, F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0")).try_cast("decimal(38,6)")
    multiplier = F.when(suffix == "k", F.lit(1000)).when(suffix == "M", F.lit(1000000)).otherwise(F.lit(1))
    scaled = F.try_multiply(number, multiplier.cast("decimal(7,0)"))
    return F.when(c.rlike(_EXACT), F.floor(scaled).try_cast("bigint"))


def parse_count_compat(text: Column | str) -> Column:
    """The original rule: expand a trailing k/M as text, cast, truncate; INT or NULL."""
    c = _col(text)
    expanded = F.when(c.endswith("k"), F.regexp_replace(c, "k", "000")).when(
        c.endswith("M"), F.regexp_replace(c, "M", "000000")
    )
    sign = F.regexp_extract(expanded, _COMPAT, 1)
    whole = F.regexp_extract(expanded, _COMPAT, 2)
    signed = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), whole)
    return F.when(expanded.rlike(_COMPAT), signed.try_cast("int"))
