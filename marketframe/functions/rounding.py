"""Rounding of gold features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Features are rounded half away from zero. Averages of 2-decimal prices often
# land on exact decimal ties that binary doubles sit just below or above; a
# nudge of this size towards infinity rounds those ties away from zero the
# same way on every engine. Set it to 0 for plain rounding.
TIE_NUDGE = 1e-9


def round_half_away(x: Column, scale: int, nudge: float = TIE_NUDGE) -> Column:
    """Round ``x`` to ``scale`` decimals, ties away from zero."""
    if nudge:
        x = x + F.signum(x) * F.lit(nudge)
    return F.round(x, scale)
