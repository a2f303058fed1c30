"""Token alignment, ranked search and language labels against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingflow.llm import alignment, jobs, languages, lexical_search

DOCUMENTS = "doc_id long, text string, id string, n_a int, query string"
ODD = [None, "", " ", "  a  b ", "12 !", "<|endoftext|> x <s>", "a▁b", "é€😀\x85\x1c\0 z\r\n", "Tie one", "tie ONE", "tie one", "word " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice("ab é\n\t '.,12<|>ß") for _ in range(40)) for _ in range(200)]
    rows = [(i if i != 2 else None, t, "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def vocabularies(spark):
    a = spark.read.text(jobs._vocabulary("byte_bpe_50k.json"), wholetext=True).first()[0]
    return a, bytes(spark.read.format("binaryFile").load(jobs._vocabulary("piece_bpe_32k.model")).first()["content"])


def plain_tokens(a: str, b: bytes):
    """Ids and byte ends of both sides, from the libraries' own results for a whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from pingflow.llm.pieces import byte_letters

    bytewise, pieces = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
    bytewise.encode_special_tokens = True
    letters = {letter: i for i, letter in enumerate(byte_letters())}

    def piece_bytes(i: int) -> bytes:
        return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    def tokens(text: str | None) -> tuple[list[int], list[int], list[bytes], list[bytes]]:
        a_ids, b_ids = bytewise.encode(f" {text}", add_special_tokens=False).ids if text else [], pieces.encode(text or "")
        a_bytes, b_bytes = [bytes(letters[c] for c in bytewise.id_to_token(i)) for i in a_ids], [piece_bytes(i) for i in b_ids]
        whole = f" {text}".encode()
        return (a_ids, b_ids, a_bytes, b_bytes) if text and b"".join(a_bytes) == b"".join(b_bytes) == whole else ([], [], [], [])

    return tokens


def test_overlaps_equal_a_plain_comparison_of_byte_ranges(odd, vocabularies):
    tokens = plain_tokens(*vocabularies)
    texts = {r["doc_id"]: r["text"] for r in odd.collect() if len(r["text"] or "") < 100}
    got = alignment.align_texts(odd, *vocabularies).collect()
    assert len(got) == 213
    for r in got:
        if r["doc_id"] in texts:
            a, b, a_bytes, b_bytes = tokens(texts[r["doc_id"]])
            ends = [np.append(0, np.cumsum([len(x) for x in side])) for side in (a_bytes, b_bytes)]
            want = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
            assert (r["a_ids"], r["b_ids"], list(zip(r["a_at"], r["b_at"], strict=True))) == (a, b, want)


def test_link_statistics_equal_a_plain_count(odd, vocabularies):
    tokens, counts, found = plain_tokens(*vocabularies), Counter(), []
    for r in odd.collect():
        a, b, a_bytes, b_bytes = tokens(r["text"])
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        last = {e: j for j, e in enumerate(ends[1])}
        links = [(i, last[e]) for i, e in enumerate(ends[0]) if e in last]
        cuts = [(-1, -1), *links]
        groups = [",".join(map(str, a[i + 1 : k + 1])) + "|" + ",".join(map(str, b[j + 1 : m + 1])) for (i, j), (k, m) in zip(cuts, links, strict=False)]
        pairs = [(b[j], a[i]) for i, j in links]
        counts.update(pairs)
        found.append((r["doc_id"], len(a), len(b), len(links), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (b_id, _), n in counts.items():
        best[b_id] = max(best.get(b_id, 0), n)
    want = [(i, a, b, n, n, sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs), h) for i, a, b, n, pairs, h in found]
    got = alignment.link_statistics(odd, *vocabularies)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert alignment.link_statistics(odd.where("false"), *vocabularies).count() == 0


def plain_search(documents: list, queries: list, top: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    held = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in queries:
        ranked = []
        for i, c in held:
            length = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w in terms(text) if w in c)
            ranked += [(-score, -1 if i is None else i)] if score else []
        out += [(item, k, i, -score) for k, (score, i) in enumerate(sorted(ranked)[:top], 1)]
    return out


def test_search_equals_a_plain_ranking(spark, odd):
    draw = random.Random(1)
    texts = [" ".join(f"t{draw.randrange(1, 200) * draw.randrange(2)}" for _ in range(draw.randrange(60))) for _ in range(1500)]
    more = odd.unionByName(spark.createDataFrame([(1000 + i, t, "x", 1, None) for i, t in enumerate(texts)], DOCUMENTS))
    asked = [("a", "t5 T6 t7 t7"), ("a", "one b"), ("none", None), (None, "ab aß t0"), ("absent", "qqq")] + [(f"q{i}", t) for i, t in enumerate(texts[:30])]
    queries = spark.createDataFrame(asked, "item_id string, text string")
    got = [(r[0], r[1], -1 if r[2] is None else r[2], r[3]) for r in lexical_search.search_documents(more, queries, top=7).collect()]
    want = plain_search([(r["doc_id"], r["text"]) for r in more.collect()], asked, 7)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert lexical_search.search_documents(more.where("false"), queries).count() == 0
    assert lexical_search.search_documents(more, queries.where("false")).count() == 0


def test_search_in_blocks_and_in_whole_numbers_gives_the_same(spark, odd, monkeypatch):
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "tie", "x 12", "ab"])], "item_id int, text string")
    want = sorted(lexical_search.search_documents(odd, queries).collect())
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 1)
    assert sorted(lexical_search.search_documents(odd, queries).collect()) == want
    search = [lexical_search.Search(np.array([[3, 0], [1, 2]], kind), 2) for kind in (np.int64, np.float64)]
    for s in search:
        s.add(np.arange(3), np.array([0, 1, 2, 2]), np.array([0, 1, 0, 1]), np.array([5, 5, 1, 1]))
    assert all((a == b).all() for a, b in zip(search[0].best(), search[1].best(), strict=True))


def test_forward_backward_equals_a_plain_chain():
    draw = np.random.default_rng(1)
    words, change, start, first = draw.random((57, 3)), draw.random((3, 3)), draw.random(3), draw.random(57) < 0.15
    first[0] = True
    ahead, back = languages.forward_backward(words, change, start, first)
    got, cuts = ahead * back, [*np.flatnonzero(first), 57]
    for a, b in zip(cuts, cuts[1:], strict=False):
        forward = [start * words[a]]
        for t in range(a + 1, b):
            forward.append((forward[-1] @ change) * words[t])
        later = np.ones(3)
        for t in reversed(range(a, b)):
            want = forward[t - a] * later
            assert got[t] / got[t].sum() == pytest.approx(want / want.sum())
            later = change @ (words[t] * later)


@pytest.fixture(scope="module")
def tongues(spark):
    """Two invented languages that differ in the endings of their words."""
    draw, ends = random.Random(2), {"aa": ("ing", "ed", "ly"), "bb": ("eaux", "ique", "é")}
    rows = []
    for i in range(600):
        lang = "ab"[i % 2] * 2
        rows.append((i, " ".join("".join(draw.choices("abcdefgh", k=4)) + draw.choice(ends[lang]) for _ in range(40)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_and_mixed_texts(spark, tongues, odd):
    model = languages.fit_languages(tongues.where("doc_id < 400"))
    tested = languages.tag_languages(tongues.where("doc_id >= 400"), model).join(tongues, "doc_id")
    assert tested.where("language = lang").count() >= 198
    texts = {r["lang"]: r["text"] for r in tongues.where("doc_id >= 598").collect()}
    mixed = languages.tag_languages(spark.createDataFrame([(1, f"{texts['aa']} {texts['bb']}")], "doc_id long, text string"), model).first()
    assert [s["language"] for s in mixed["spans"]] == ["aa", "bb"] and abs(mixed["spans"][0]["words"] - 40) < 3
    got = languages.tag_languages(odd, model).collect()
    assert len(got) == 213 and all(0 <= r["share"] <= 1 for r in got)
    named = {r["doc_id"]: r["language"] for r in got}
    assert [named[i] for i in (0, 1, None, 4)] == ["und"] * 4 and named[8] in ("aa", "bb")
    assert languages.tag_languages(odd.where("false"), model).count() == 0


def test_languages_without_labels_are_unknown(tongues):
    for rows in (tongues.where("false"), tongues.withColumn("lang", F.lit(None).cast("string"))):
        assert {r["language"] for r in languages.tag_languages(tongues, languages.fit_languages(rows)).collect()} == {"und"}
    one = languages.fit_languages(tongues.where("lang = 'aa'"))
    assert {(r["language"], r["share"]) for r in languages.tag_languages(tongues, one).collect()} == {("aa", 1.0)}


def test_columns_encode_like_the_tokenizer_library(vocabularies):
    """The texts are random rows of characters at which a text may or may not be cut."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from pingflow.llm.pieces import tokenizer_encoder

    draw = random.Random(7)
    letters = "ab'sretZ\u00e9.,!1 2\n\n\t   \r\0\x1c\x85\u00a0\u2003\u3000\u201c\u6f22\U0001f600<|endoftext|>"
    texts = [None, "", *ODD[2:], *("".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(5000))]
    plain = Tokenizer.from_str(vocabularies[0])
    plain.encode_special_tokens = True
    want = [np.array(plain.encode(t or "", add_special_tokens=False).ids, np.uint16).tobytes() for t in texts]
    encoder = tokenizer_encoder(vocabularies[0], 100_000)
    for kind in (pa.string(), pa.large_string()):
        assert encoder.texts(pa.array(["x", *texts], kind)[1:]) == want
    assert encoder.texts(pa.array([], pa.string())) == [] and encoder.texts(pa.array([None, ""], pa.string())) == [b"", b""]
