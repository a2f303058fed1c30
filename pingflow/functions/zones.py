"""Zone keys of a ping.

Four keys are in use:

* ``full``         -- state plus municipality padded to three digits
  (``"09" + "4"`` gives ``"09004"``); null when either part is null.
* ``underscore``   -- state and municipality as stored, joined by ``_``
  (``"09_4"``); null when either part is null.
* ``municipality`` -- the bare municipality code as stored; codes of
  different states collide.
* ``block``        -- the census block group ``cvegeo``.

``concat`` is used rather than ``concat_ws`` because it propagates nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS = ("full", "underscore", "municipality", "block")


def full_key(ent: str = "cve_ent", mun: str = "cve_mun") -> Column:
    """``cve_ent || lpad(cve_mun, 3, '0')``; ``lpad`` also keeps only the first 3 characters."""
    return F.concat(F.col(ent), F.lpad(F.col(mun), 3, "0"))


def underscore_key(ent: str = "cve_ent", mun: str = "cve_mun") -> Column:
    """``cve_ent || '_' || cve_mun`` exactly as stored."""
    return F.concat(F.col(ent), F.lit("_"), F.col(mun))


def bare_key(mun: str = "cve_mun") -> Column:
    """The municipality code as stored."""
    return F.col(mun)


def block_key(block: str = "cvegeo") -> Column:
    """The census block group as stored."""
    return F.col(block)


def zone_key(key: str) -> Column:
    """The column expression of one of the four named keys."""
    if key == "full":
        return full_key()
    if key == "underscore":
        return underscore_key()
    if key == "municipality":
        return bare_key()
    if key == "block":
        return block_key()
    raise ValueError(f"unknown zone key {key!r}; expected one of {KEYS}")


def five_char_key(col: Column | str) -> Column:
    """Left-pad with ``0`` to five characters, or keep the first five."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), 5, "0")
