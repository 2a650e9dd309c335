"""Scalar column expressions shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` on wall-clock timestamps.

    The difference is taken without a time zone, so clock changes of the session's zone don't count.
    """
    gap = _col(end) - _col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    seconds = ((part("DAY") * 24 + part("HOUR")).cast("long") * 60 + part("MINUTE")) * 60 + part("SECOND")
    return (seconds * 1_000_000).cast("long") / F.lit(60_000_000.0)


def bin_index(value, edges: Sequence[float]) -> Column:
    """0-based bin of ``value`` for bins ``[edges[i], edges[i+1])``; null outside or null."""
    v = _col(value)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = None
        if lo != -math.inf:
            cond = v >= F.lit(float(lo))
        if hi != math.inf:
            upper = v < F.lit(float(hi))
            cond = upper if cond is None else cond & upper
        if cond is None:
            cond = v.isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bin_label(value, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the ``[lo, hi)`` bin holding ``value``; null outside or null."""
    idx = bin_index(value, edges)
    return F.get(F.array(*[F.lit(x) for x in labels]), idx)


def _edge_text(x: float) -> str:
    if x == math.inf:
        return "+inf"
    if x == -math.inf:
        return "-inf"
    return str(int(x)) if float(x).is_integer() else str(x)


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Labels ``[lo, hi[`` of left-closed bins, with the edges as written."""
    return [f"[{_edge_text(edges[i])}, {_edge_text(edges[i + 1])}[" for i in range(len(edges) - 1)]


def count_non_null(*cols) -> Column:
    """Number of non-null values among the columns, per row."""
    return sum((_col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def null_sentinels(c, sentinels: Sequence[float]) -> Column:
    """The value, or null when it equals one of the missing-value sentinels."""
    v = _col(c)
    return F.when(v.isin(*[F.lit(float(s)) for s in sentinels]), F.lit(None).cast("double")).otherwise(v)


def decode_flags(c, names: Sequence[str]) -> list[Column]:
    """One boolean per character of a 0/1 flag string, '1' meaning true."""
    return [(F.substring(_col(c), i + 1, 1) == F.lit("1")).alias(n) for i, n in enumerate(names)]


def split_coordinates(c) -> tuple[Column, Column]:
    """Latitude and longitude doubles from a ``"lat, lon"`` text."""
    parts = F.split(_col(c), ",")
    return (F.trim(F.get(parts, 0)).try_cast("double"), F.trim(F.get(parts, 1)).try_cast("double"))


def first_segment(c, sep: str = ";") -> Column:
    """Alphabetically smallest item of a separated list."""
    return F.array_min(F.split(_col(c), sep))


def short_code(c, n: int = 6) -> Column:
    """Last ``n`` characters of a code."""
    return F.right(_col(c), F.lit(n))


def department_of(c) -> Column:
    """Department code: the first two characters of a commune code."""
    return F.left(_col(c), F.lit(2))


def route_label(origin, destination, sep: str = " → ") -> Column:
    """``origin → destination``; null when either side is null."""
    return F.concat(_col(origin), F.lit(sep), _col(destination))


def period_label(c, names: Sequence[str], base: int = 1) -> Column:
    """Name of a month or weekday number; ``base`` is the number of the first name."""
    return F.get(F.array(*[F.lit(n) for n in names]), _col(c) - F.lit(base))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
