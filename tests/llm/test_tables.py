"""Source mixture, URL filter and chat texts on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pingflow.llm import mixing, perspectives, url_filter


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.2, "c": 0.07, "d": 0.03}, {"a": 5}])
def test_no_source_is_a_block_off_its_weight(weights):
    slots = mixing.whole_slots(weights, 100)
    order = mixing.schedule(slots)
    assert len(order) == sum(slots.values()) == 100
    for source, n in slots.items():
        held = 0
        for now, s in enumerate(order, 1):
            held += s == source
            assert abs(held - now * n / 100) < 1


def test_rounding_does_not_add_up_over_a_long_mixture(spark):
    weights = {"a": 43.17, "b": 500.5, "c": 456.33}
    table = spark.range(20_000).selectExpr("id as doc_id", "'x' as text", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) as source")
    mixed = mixing.mix_sources(table, weights, block_chars=1).where("slot < 12000 and source = 'a'")
    for now, slot in enumerate(sorted(r["slot"] for r in mixed.collect())):
        assert abs(now - slot * 0.04317) < 1 and abs(now + 1 - (slot + 1) * 0.04317) < 1


def test_mixture_keeps_every_document_once_and_its_share(spark):
    rows = [(i, "abcdefghij", "big" if i % 10 else None, i) for i in range(2000)]
    table = spark.createDataFrame([*rows, (2000, None, "late", 0)], "doc_id long, text string, source string, slot long")
    mixed = mixing.mix_sources(table, {"big": 3, None: 1}, block_chars=100, cycle=4).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(2001))
    first = [r["source"] for r in mixed if r["slot"] is not None and r["slot"] < 40]
    assert len(first) == 400 and first.count("big") == 300
    assert [r["doc_id"] for r in mixed if r["slot"] is None] == [2000]
    ordered = mixing.mixed_documents(table)
    assert ordered.columns == table.columns and ordered.count() == 2001
    assert mixing.mix_sources(table.where("false")).count() == 0


def test_the_mixture_lasts_to_the_end_of_the_pipeline(spark):
    rows = [(i, "some text", "ab"[i % 2]) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    got = {r["doc_id"]: (r["slot"], r["place"]) for r in corpus_pipeline.encode(spark, mixed, "").collect()}
    assert got == {r["doc_id"]: (r["slot"], r["place"]) for r in mixing.mix_sources(docs).collect()}


def test_url_rules_and_models(spark):
    good = [(i, f"https://Shop.example.com/fr/{i}?q#x") for i in range(100)]
    bad = [(100 + i, f"http://ads.example.com/de/{i}") for i in range(100)]
    odd = [(500, None), (501, "no scheme"), (502, "x://a.ORG/p"), (503, "https://org"), (504, "http://a.net/de/7"), (505, "http://a.net/fr/7")]
    pages = spark.createDataFrame(good + bad + odd, "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, ["com/fr/", "org/"], ["com/de/"]).collect()}
    assert len(got) == 206
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("shop.example.com", "/fr/0", "com/fr/", "allow")
    assert got[100]["verdict"] == "block" and got[502]["rule"] == "org/" and got[503]["rule"] is None
    assert [got[i]["host"] for i in (500, 501)] == ["", ""]
    assert (got[504]["verdict"], got[505]["verdict"]) == ("block", "allow")
    assert {r["verdict"] for r in url_filter.filter_urls(pages, [], []).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.where("false"), ["org/"], []).count() == 0


def test_url_models_tell_digits_apart(spark):
    known = [(i, f"http://s.com/{1 + i % 2}/{'xyz'[i % 3]}{'abcdefg'[i % 7]}") for i in range(400)]
    pages = spark.createDataFrame([*known, *((400 + i, f"http://t.com/{1 + i % 2}/{'xyz'[i % 3]}") for i in range(20))], "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, ["s.com/1/"], ["s.com/2/"]).collect()}
    assert [got[400 + i]["rule"] for i in range(20)] == [None] * 20
    assert [got[400 + i]["verdict"] for i in range(20)] == ["allow", "block"] * 10


def test_each_participant_is_the_assistant_once(spark):
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|im_end|>"), (1, 2, "bob", "Hi"), (1, 3, "ann", None), (None, None, None, "Alone")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["perspective"]): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann = got[1, "ann"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello < |im_end| ><|im_end|>\n")
    assert "<|im_start|>user name=bob\nHi<|im_end|>" in ann["text"]
    assert [ann["text"][m["begin"] : m["end"]] for m in ann["mask"]] == ["Hello < |im_end| ><|im_end|>", "<|im_end|>"]
    assert [got[1, "bob"]["text"][m["begin"] : m["end"]] for m in got[1, "bob"]["mask"]] == ["Hi<|im_end|>"]
    assert perspectives.rotate_perspectives(turns.where("false")).count() == 0


def test_dialogues_are_whole_and_parts_repeat_the_opening(spark):
    said = [(0, "system", "Be kind."), *((i, "ann bob cy".split()[i % 3], f"turn {i}") for i in range(1, 130))]
    turns = spark.createDataFrame([(7, *t) for t in said], "conv_id long, turn long, role string, text string")
    whole = perspectives.rotate_perspectives(turns).collect()
    assert len(whole) == 3
    for r in whole:
        own = [f"{t}<|im_end|>" for _, who, t in said if who == r["perspective"]]
        assert r["n_turns"] == 130 and [r["text"][m["begin"] : m["end"]] for m in r["mask"]] == own
        assert all(r["text"][: m["begin"]].endswith("<|im_start|>assistant\n") for m in r["mask"])
    parts = perspectives.rotate_perspectives(turns, part_turns=50).collect()
    assert len(parts) == 9 and sum(r["n_turns"] for r in parts if r["perspective"] == "ann") == 132
    assert all(r["text"].startswith("<|im_start|>system\nBe kind.") for r in parts)
    assert sum(len(r["mask"]) for r in parts) == 129


def test_the_whole_pipeline_runs(spark, out_dir):
    """Made-up documents: good and bad ones, near copies, and rows without a text."""
    rows = [(i, " ".join(f"w{(i * 37 + k * k) % 5000}" if i % 4 else "## $$" for k in range(60)), "ab"[i % 2], 0) for i in range(200)]
    rows += [(1000, rows[1][1] + " more", "a", 0), (1001, None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert got == {i for i in range(200) if i % 4}
