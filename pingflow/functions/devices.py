"""Short form of device ids, for tables that are moved and sorted by device.

An advertising id is 36 characters, which hold 16 bytes.  ``packed_id`` keeps those,
a mark for the spelling, and what follows them in longer ids; any other id keeps all
of its bytes.  Two ids have the same short form only if they are equal, and
``plain_id`` gives the id back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOWER, _UPPER, _OTHER = bytearray(b"l"), bytearray(b"u"), bytearray(b"x")
ID_LENGTH = 36
_PARTS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def _spelled(digits: str) -> str:
    return "\\A" + "-".join(f"[{digits}]{{{n}}}" for _, n in _PARTS)


def packed_id(caid: str = "caid") -> Column:
    """The short form of a device id, as binary; null for null."""
    c = F.col(caid)
    digits = F.unhex(F.replace(F.substring(c, 1, ID_LENGTH), F.lit("-"), F.lit("")))
    more = F.substring(c.cast("binary"), ID_LENGTH + 1, 2**31 - 1)
    return (
        F.when(c.rlike(_spelled("0-9a-f")), F.concat(F.lit(_LOWER), digits, more))
        .when(c.rlike(_spelled("0-9A-F")), F.concat(F.lit(_UPPER), digits, more))
        .otherwise(F.concat(F.lit(_OTHER), c.cast("binary")))
    )


def plain_id(packed: str = "caid") -> Column:
    """The device id of a short form."""
    c = F.col(packed)
    mark, more = F.substring(c, 1, 1), F.substring(c, 18, 2**31 - 1).cast("string")
    spelled = F.concat_ws("-", *(F.substring(F.hex(F.substring(c, 2, 16)), at, n) for at, n in _PARTS))
    return (
        F.when(mark == F.lit(_LOWER), F.concat(F.lower(spelled), more))
        .when(mark == F.lit(_UPPER), F.concat(spelled, more))
        .otherwise(F.substring(c, 2, 2**31 - 1).cast("string"))
    )


def with_short_ids(pings: DataFrame) -> DataFrame:
    """Pings with ``caid`` as a hash of 128 bits, for results that count devices but don't name them.

    That any two of ten billion ids share a hash has a chance of less than 1 to 10**18.
    A null id stays null, and ids that are no strings stay as they are.
    """
    if pings.schema["caid"].dataType != T.StringType():
        return pings
    caid = F.col("caid")
    return pings.withColumn("caid", F.when(caid.isNotNull(), F.struct(F.xxhash64(caid).alias("a"), F.xxhash64(F.lit(1), caid).alias("b"))))
