"""Maps from a 1-based global position to a 1-5 score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_LEVELS = 5


def quantile_bin(position: Column, n: Column | int) -> Column:
    """Right-closed quintile bin of a 1-based position among ``n >= 2`` rows.

    ``max(1, ceil(5 (p - 1) / (n - 1)))`` in integer arithmetic, so no
    floating-point bin edge can misplace a row.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    p = position.cast("long")
    n_long = n_col.cast("long")
    raw = F.lit(SCORE_LEVELS) * (p - 1) + n_long - 2
    binned = (raw - F.pmod(raw, n_long - 1)) / (n_long - 1)
    return F.greatest(F.lit(1), binned.cast("int"))


def quantile_ends(n: int) -> list[int]:
    """The last position of each quintile bin but the highest, among ``n >= 2`` rows (see ``quantile_bin``)."""
    return [level * (n - 1) // SCORE_LEVELS + 1 for level in range(1, SCORE_LEVELS)]


def ntile_ends(n: int, tiles: int = SCORE_LEVELS) -> list[int]:
    """The last position of each tile but the highest when ``n`` rows are cut into ``tiles`` (see ``ntile_of``)."""
    return [tile * (n // tiles) + min(tile, n % tiles) for tile in range(1, tiles)]


def ntile_of(position: Column, n: Column | int, tiles: int = SCORE_LEVELS) -> Column:
    """Tile of a 1-based position when ``n`` ordered rows are cut into ``tiles``.

    Groups differ in size by at most one and the larger groups come first, as
    SQL ``NTILE`` does.  With fewer rows than tiles the higher tiles stay unused.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    p = position.cast("long")
    n_long = n_col.cast("long")
    q = (n_long - F.pmod(n_long, F.lit(tiles))) / F.lit(tiles)
    q = q.cast("long")
    m = F.pmod(n_long, F.lit(tiles))
    big = m * (q + 1)
    first = ((p - 1) - F.pmod(p - 1, q + 1)) / (q + 1) + 1
    rest_num = p - 1 - big
    second = m + F.when(q > 0, (rest_num - F.pmod(rest_num, F.greatest(q, F.lit(1)))) / F.greatest(q, F.lit(1))).otherwise(0) + 1
    return F.when(p <= big, first).otherwise(second).cast("int")


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    """The three scores as digits, recency first, e.g. ``'531'``."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
