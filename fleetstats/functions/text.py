"""Text expressions used by the governance stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_host_id(host_id: Column | str) -> Column:
    """``H``, then the 2nd and 3rd characters of the id, then ``***``; NULL stays NULL.

    ``H0000007`` becomes ``H00***``. Only three characters of the id survive, so
    the masked id can be shared outside the operations team.
    """
    c = _col(host_id)
    return F.concat(F.lit("H"), F.substring(c, 2, 2), F.lit("***"))


def null_outside(x: Column | str, low: float = 0.0, high: float = 100.0) -> Column:
    """Keep a value inside ``[low, high]``; anything outside becomes NULL (the row is kept)."""
    c = _col(x)
    return F.when(c.between(F.lit(low), F.lit(high)), c)
