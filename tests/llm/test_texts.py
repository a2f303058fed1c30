"""Operations on text columns against plain versions of what they compute.

All texts, labels and dialogues here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingflow.llm import byte_pairs, fingerprints, jobs, line_rules, near_duplicates, quality_model, severity, token_files
from pingflow.llm.sparse_regression import fit_grades

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, source string, lines string, share double"


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    # Letters only: lines that differ in numbers alone count as one.
    draw, letters = random.Random(seed), str.maketrans("0123456789", "abcdefghij")
    return [f"w{draw.randrange(vocabulary)}".translate(letters) for _ in range(n)]


def odd_texts() -> list[str | None]:
    long = " ".join(words(30_000, 1))
    return [None, "", " \n\t ", "a", "a b c d", "x " * 200, "é€😀 \x85 \x1c\0 a  b\r\n  c", "same text here", "same text here", long]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, None if i % 4 == 1 else "s", None, 0.5) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


def test_line_counts_equal_a_plain_count(odd):
    def plain(text):
        found = re.findall(WORD, text or "")
        at = {}
        for i in range(len(found) - 4):
            at.setdefault(tuple(found[i : i + 5]), []).append(i)
        covered = {i + j for v in at.values() if len(v) > 1 for i in v for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = line_rules.with_counts(odd).select("text", *names).collect()
    assert len(got) == 11
    assert all(tuple(r[n] for n in names) == plain(r["text"]) for r in got)


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "All rights reserved by the owners of this page"
    body = [(i, " ".join(words(40, i)) + "\n" + notice, "a") for i in range(40)]
    bare = [(100, "\n".join([notice] * 3), "a")]
    copies = [(200 + i, "\n".join(" ".join(words(12, 900 + k)) for k in range(6)), "a") for i in range(40)]
    table = spark.createDataFrame(body + bare + copies, "doc_id long, text string, source string")
    verdicts = {r["doc_id"]: r["kept"] for r in line_rules.judge_documents(table).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [100]
    cleaned = {r["doc_id"]: r["text"] for r in line_rules.clean_documents(table, size_col=None).collect()}
    # One document keeps the notice.
    assert len(cleaned) == 80 and sum(notice in t for t in cleaned.values()) == 1 and cleaned[200] == copies[0][1]


def test_pages_of_menu_lines_are_rejected(spark):
    menu = [" ".join(words(6, 700 + k)) for k in range(20)]
    pages = [(i, "\n".join([*menu, " ".join(words(6, i))]), "a") for i in range(60)]
    table = spark.createDataFrame(pages, "doc_id long, text string, source string")
    assert line_rules.boilerplate_lines(table).count() == 20
    # The page that keeps the menu's lines stays.
    assert sum(r["kept"] for r in line_rules.judge_documents(table).collect()) == 1


def test_code_keeps_its_lines(spark):
    code = [f"def {'x' * (i + 1)}(a):\n    if a {{\n        return call(a, b, c, d, e, f);\n    }}\n    else {{\n    pass\n    }}\n}}" for i in range(30)]
    table = spark.createDataFrame([(i, t + "\n" + " ".join(words(30, i)), "a") for i, t in enumerate(code)], "doc_id long, text string, source string")
    assert {r["text"] for r in line_rules.clean_documents(table, size_col=None).collect()} == {r["text"] for r in table.collect()}


def test_near_copies_leave_one_whole_text(spark):
    lines = [" ".join(words(9, 400 + k)) for k in range(20)]
    copies = [(i, "\n".join(" ".join(words(9, 800 + i)) if k == i % 20 else line for k, line in enumerate(lines)), "a") for i in range(40)]
    kept = line_rules.clean_documents(spark.createDataFrame(copies, "doc_id long, text string, source string"), size_col=None).collect()
    assert kept and (kept[0]["doc_id"], kept[0]["text"], "a") in copies


def test_a_notice_is_found_on_a_host_of_any_size(spark):
    notice = "All rights reserved by the owners of this page"
    pages = [(" ".join(words(12, i)) + ("\n" + notice if i < 30 else ""), "a") for i in range(700)]
    found = line_rules.boilerplate_lines(spark.createDataFrame(pages + pages[-1:] * 300, "text string, source string"))
    assert [r["n"] for r in found.collect()] == [30]


def test_near_copies_share_a_class(spark):
    rows, group = [], {}
    for g in range(30):
        base = words(200, g)
        for k in range(5):
            text = list(base)
            if k:
                text[(g * 7 + k * 31) % 200] = f"edit{g}-{k}"
            rows.append((len(rows), " ".join(text)))
            group[len(rows) - 1] = g * 5
    rows += [(1000 + i, " ".join(words(200, 5000 + i))) for i in range(50)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: group.get(i, i) for i, _ in rows}
    assert sum(r["first"] for r in got) == 80


def test_near_copies_within_a_large_family_of_one_template_are_found(spark):
    template, rows = words(300, 1), []
    for pair in range(1000):
        own = words(10, 10_000 + pair)
        rows += [(2 * pair + k, " ".join(template + own + words(14, 20_000 + 2 * pair + k))) for k in range(2)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_copies_of_copies_are_joined_before_all_pairs_are_filtered(spark, monkeypatch):
    draw, texts, filtered = random.Random(1), [words(150, 1, 50_000)], []
    for i in range(1, 400):
        copy = list(texts[draw.randrange(max(0, i - 160), i)])
        for _ in range(draw.randrange(1, 3)):
            copy[draw.randrange(150)] = f"edit{draw.random()}"
        texts.append(copy)
    every_pair = near_duplicates._similar_enough

    def counted(*given):
        filtered.append(every_pair(*given).count())
        return every_pair(*given)

    monkeypatch.setattr(near_duplicates, "_similar_enough", counted)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicates(table).collect()} == {0}
    assert sum(filtered) < 20


def test_all_pairs_of_near_copies_are_found(spark):
    """Against a comparison of all pairs, on texts edited to any degree."""
    import pyarrow as pa

    draw, texts = random.Random(6), []
    for g in range(40):
        base = words(draw.randrange(40, 200), 3000 + g)
        for _ in range(6):
            edits = draw.randrange(6)
            texts.append(" ".join(f"new{draw.random()}" if draw.random() < edits / 150 else w for w in base))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(table).collect()}
    from pingflow.llm.words import document_shares, text_shingles

    weights = near_duplicates.shingle_weights(document_shares(table.select("text"), text_shingles))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    near = near_duplicates.similarities(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs]), weights) >= 0.8
    wanted = [p for p, n in zip(pairs, near, strict=True) if n]
    assert len(wanted) > 200
    assert sum(classes[i] == classes[j] for i, j in wanted) >= 0.95 * len(wanted)
    assert all(i // 6 == j // 6 for i, j in classes.items())


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    a, b = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(1, a, "x"), (1, b, "y"), (2, a, "x"), (3, b + " end", "y"), (4, "other", "z"), (4, "other", "z"), (None, a, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = near_duplicates.without_near_duplicates(table).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[1], rows[4], rows[6]]))


def test_similarity_is_the_weighted_share_of_shingles():
    import pyarrow as pa

    a, b = words(50, 1), words(50, 1)
    b[49] = "other"
    flat = np.ones(1 << 18)
    got = near_duplicates.similarities(pa.array([" ".join(a), "", None]), pa.array([" ".join(b), "x", None]), flat)
    assert got == pytest.approx([45 / 47, 0, 0])


def test_tokens_equal_the_tokenizer_libraries_and_decode_to_the_text(spark, odd, out_dir):
    import tiktoken

    ranks = byte_pairs.read_ranks(spark, jobs._vocabulary("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(odd.withColumn("t", F.col("text")), ranks), ranks).collect()
    assert len(got) == 11
    for r in got:
        assert r["ids"] == plain.encode_ordinary(r["t"] or "")
        assert bytes(r["decoded"]) == (r["t"] or "").encode()
    token_files.write_token_files(odd, out_dir + "/tokens", jobs._vocabulary("byte_bpe_50k.json"))
    back = token_files.read_token_files(spark, out_dir + "/tokens").orderBy("start").collect()
    assert sum(len(r["ids"]) // 4 for r in back) == back[-1]["start"] + len(back[-1]["ids"]) // 4
    want = sorted([*plain.encode_ordinary(r["t"] or ""), 0] for r in got)
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in back) == want


@pytest.mark.parametrize("longest", [4, 5, 16])
def test_code_words_round_trip_within_their_limit(longest):
    draw = np.random.default_rng(3)
    counts = np.zeros(40, np.int64)
    counts[5:20] = 2 ** np.arange(15)
    lengths = token_files.code_lengths(counts, longest)
    assert lengths.max() <= longest and (2.0 ** -lengths[lengths > 0]).sum() == 1
    ids = draw.choice(np.arange(5, 20), 1000)
    payload, points = token_files.pack(ids, token_files.code_words(lengths), lengths)
    assert (token_files.unpack(payload, points, 1000, token_files.decode_table(lengths)) == ids).all()


def test_severity_finds_telling_terms(spark):
    rude = ["dolt", "lout", "oaf"]
    rows = [(i, " ".join(words(60, i) + ([rude[i % 3]] if i % 4 == 0 else []) + (rude if i % 8 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = severity.fit_severity(table.where("doc_id < 300"))
    got = {r["doc_id"]: r for r in severity.score_severity(table, model).collect()}
    assert all(got[i]["toxic"] == bool(t) for i, _, t in rows[300:])
    assert np.mean([got[i]["severity"] for i in range(304, 400, 8)]) > np.mean([got[i]["severity"] for i in range(308, 400, 8)])


def test_grades_are_fitted_by_their_own_probability():
    draw = np.random.default_rng(5)
    held = draw.random((400, 4)) < 0.5
    grades = np.searchsorted([0.3, 1.6], held @ np.array([1.5, 0.7, 0, -0.5]) + draw.logistic(0, 0.5, 400))
    row, feature = np.nonzero(held)
    weights, thresholds = fit_grades(grades, row, feature, 4, 1e-3)

    def loss(w: np.ndarray, t: np.ndarray) -> float:
        reach = np.hstack([np.ones((400, 1)), 1 / (1 + np.exp(t - (held @ w)[:, None])), np.zeros((400, 1))])
        return -np.log(reach[np.arange(400), grades] - reach[np.arange(400), grades + 1]).mean() + 1e-3 * np.abs(w).sum()

    best = loss(weights, thresholds)
    for size in (0.3, 0.03, 0.01):
        assert all(loss(weights + draw.normal(0, size, 4), thresholds + draw.normal(0, size, 2)) > best - 1e-7 for _ in range(200))


def test_quality_rules_separate_held_out_texts(spark):
    rows = [(i, " ".join(words(80, i)) if i % 3 else " ".join(w + "###" for w in words(80, i)), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    statistics = quality_model.with_statistics(table).join(table.select("doc_id", "label"), "doc_id")
    model = quality_model.fit_rules(statistics.where("doc_id < 200"))
    got = statistics.where("doc_id >= 200").select("label", model.score().alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in got)
    assert quality_model.fit_rules(statistics.where("label = 1")).rules == []


def test_fingerprints_follow_edits(spark):
    texts = [" ".join(words(300, i)) for i in range(40)]
    rows = [(i, t, " ".join(t.split()[:200]) + " " + " ".join(words(100, 999 + i)), texts[i - 1]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    band = fingerprints.term_band(table)
    got = fingerprints.with_fingerprints(table, {"text": "a", "edited": "b", "other": "c"}, band).toPandas()
    assert dict(zip(got.doc_id, got.a, strict=True)) == {(i - 1) % 40: p for i, p in zip(got.doc_id, got.c, strict=True)}
    near, far = fingerprints.likenesses(got.a, got.b), fingerprints.likenesses(got.a, got.c)
    assert (near > far).all() and near.mean() > 0.25 and far.mean() < 0.1
    assert (fingerprints.likenesses(got.a, got.a) == 1).all()


def test_each_hash_covers_all_terms_of_its_subset():
    import pyarrow as pa

    from pingflow.llm.words import cells, mix, text_terms

    texts = pa.array([" ".join(words(90, 1)), None, "one two two", " ".join(words(400, 2)[:200])])
    band = np.arange(1 << 18) % 3 > 0
    got = fingerprints.fingerprint_texts(texts, band)
    of, terms, _ = text_terms(texts)
    for i in range(4):
        own = [int(t) for t in terms[of == i]]
        kept = [t for t in own if band[cells(np.array([t], np.uint64))[0]]] or own
        for s, share in enumerate(fingerprints.SHARES):
            for k in range(fingerprints.SUBSETS):
                drawn = [int(mix(np.array([(t + (k + 1) * 0xD6E8FEB86659FD93) % 2**64], np.uint64))[0]) for t in kept]
                total = sum(int(mix(np.array([d], np.uint64))[0]) for d in drawn if d <= share * 2**64) % 2**64
                assert got[i, s * fingerprints.SUBSETS + k] == (total % 65535 + 1 if total else 0)


def test_odd_and_empty_tables_have_results(spark, odd, nothing):
    model = severity.fit_severity(odd.withColumn("toxic", F.lit(None).cast("int")))
    rules = quality_model.RuleModel(0.0, [])
    for table, n in ((odd, 11), (nothing, 0)):
        assert severity.score_severity(table, model).where("not toxic").count() == n
        assert quality_model.with_statistics(table).select(rules.score().alias("s")).where("s = 0.5").count() == n
        assert near_duplicates.near_duplicates(table).count() == n
        assert line_rules.judge_documents(table).count() == n
        assert line_rules.clean_documents(table, size_col=None).columns == table.columns
        assert fingerprints.with_fingerprints(table, {"text": "p"}, fingerprints.term_band(table)).count() == n
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(odd).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, None: None, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert os.environ["TOKENIZER_DIR"]
