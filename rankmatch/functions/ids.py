"""Deterministic, UUID-shaped match ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_id(namespace: str, *parts: Column, salt: str = "") -> Column:
    """8-4-4-4-12 lower-case hex from the md5 of a namespace and the identifying columns.

    The same match always gets the same id, so replays and restarts do not
    create new ids; ``salt`` separates deliberate reruns when that is wanted.
    """
    h = F.md5(F.concat_ws("|", F.lit(namespace), F.lit(salt), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
