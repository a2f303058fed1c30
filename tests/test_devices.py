"""Short forms of device ids."""

from __future__ import annotations

from pingflow.functions.devices import packed_id, plain_id, with_short_ids


def test_short_ids_give_every_id_back_and_stay_distinct(spark):
    # Made-up ids: both spellings, digits only, mixed case, cut off, with a line end, empty and null.
    one = "0a1b2c3d-1111-2222-3333-444455556666"
    ids = [one, one.upper(), one.replace("a", "A"), "0" * 8 + "-0000-0000-0000-" + "0" * 12, one[:-1], one + "\n", one + "-17ñ", one.upper() + "x", one.replace("-", ""), "ñ", "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "caid string").select("caid", packed_id().alias("short"))
    found = rows.select("caid", "short", plain_id("short").alias("back")).collect()
    assert [r["back"] for r in found] == ids
    assert len({r["short"] and bytes(r["short"]) for r in found}) == len(ids)
    assert [len(r["short"]) for r in found[:2]] == [17, 17]


def test_hashed_ids_are_small_and_keep_devices_apart(spark):
    # Made-up ids.
    pings = spark.createDataFrame([(i,) for i in ["a", "a", "b", "", None]], "caid string")
    found = [r["caid"] for r in with_short_ids(pings).collect()]
    assert found[0] == found[1] and found[4] is None
    assert len({tuple(f) for f in found[:4]}) == 3
    assert with_short_ids(with_short_ids(pings)).collect() == with_short_ids(pings).collect()
