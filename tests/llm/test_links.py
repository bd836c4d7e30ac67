"""Similar vectors, filter audits and aligned tokenizers against brute force, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import filter_audit, queries, similar_vectors, token_alignment
from shoplake.sources.tables import read_table


# ---- similar vectors ----------------------------------------------------------------

VECTORS = "vec_id long, embedding array<double>, label string, links long"


def brute_links(rows, at_least):
    """(id, links, smallest reachable id) of each row."""
    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    def cosine(a, b):
        a, b = (np.array(v + [0.0] * (max(len(a), len(b)) - len(v))) for v in (a, b))
        a, b = a / abs(a).max(), b / abs(b).max()
        return a @ b / np.sqrt((a @ a) * (b @ b))

    n = len(rows)
    near = [[j for j in range(n) if j != i and None not in (rows[i][0], rows[j][0], rows[i][2])
             and rows[i][2] == rows[j][2] and usable(rows[i][1]) and usable(rows[j][1])
             and cosine(rows[i][1], rows[j][1]) >= at_least] for i in range(n)]
    result = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in near[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        smallest = min((rows[j][0] for j in seen), default=None) if rows[i][0] is not None else None
        result.append((rows[i][0], len(near[i]), smallest, rows[i][0] == smallest))
    return result


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 16)  # so that a group of copies takes several blocks
    random = np.random.RandomState(1)
    centres = random.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.12 * random.normal(size=24)).tolist(), "ab"[i % 2], 0) for i in range(300)]
    rows += [(300 + i, (centres[0] + 0.1 * random.normal(size=24)).tolist(), "a", 0) for i in range(60)]
    rows += [(400 + i, rows[3][1], "b", 0) for i in range(30)] + [rows[5], rows[5]]
    same = (2 * np.array(rows[1][1])).tolist()
    rows += [(500, same, "b", 0), (501, same, "a", 0), (502, same, None, 0), (None, same, "b", 0), (503, None, "b", 0),
             (504, [], "b", 0), (505, [0.0] * 24, "b", 0), (506, [float("nan")] * 24, "b", 0), (507, [None, 1.0], "b", 0),
             (508, [1.0, 0.0], "b", 0), (509, [1e300, 0.0, 0.0], "b", 0), (510, [float("inf"), 1.0], "b", 0)]
    got = [tuple(r) for r in similar_vectors.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=key) == sorted(brute_links(rows, 0.93), key=key)
    assert max(r[1] for r in got) > 60


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors.link_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    (row,) = similar_vectors.link_vectors(spark.createDataFrame([(4, None, "a", 1)], VECTORS)).collect()
    assert tuple(row) == (4, 0, 4, True)


@pytest.mark.parametrize("rows", [1, 300, 100_000])
def test_filters_find_pairs_at_the_limit(rows):
    """At any number of vectors, pairs right at the least cosine share a filter, and others seldom do."""
    random = np.random.RandomState(2)
    first, other = random.normal(size=(2, 400, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(1, keepdims=True) * first
    second = 0.93 * first + np.sqrt(1 - 0.93 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    limit, codes = similar_vectors.plan_filters(64, rows, 0.93)
    passed = [collections.defaultdict(set) for _ in range(2)]
    for side, vectors in zip(passed, (first, second)):
        for row, name in zip(*(x.tolist() for x in similar_vectors.passed_filters(vectors, limit, codes))):
            side[row].add(name)
    assert sum(bool(passed[0][i] & passed[1][i]) for i in range(400)) >= 390
    assert rows < 1000 or sum(bool(passed[0][i] & passed[1][i - 1]) for i in range(400)) < 20


# ---- filter audit -------------------------------------------------------------------

def brute_audit(rows, letters):
    """Applies the filters one after another, for every order; a row is (part, letters it fails, good)."""
    want, sums = {}, collections.Counter()
    for part in {r[0] for r in rows}:
        every = [r for r in rows if r[0] == part]
        for order in itertools.permutations(letters):
            left = every
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                failing = sum(f in r[1] for r in every)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone),
                                                    sum(r[1] == f for r in every), sum(bool(r[2]) for r in gone))
                sums[part, f] += len(gone)
    return {(*k, *v, sums[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_equals_running_the_filters(spark):
    random = np.random.RandomState(3)
    rows = [(["x", "y", ""][i % 3], "".join(f for f in "PQRS" if random.rand() < 0.3), i % 4 == 0) for i in range(200)]
    table = spark.createDataFrame([(p or None, f, g if i % 7 else None) for i, (p, f, g) in enumerate(rows)],
                                  "part string, mask string, kept boolean")
    rows = [(p, f, g if i % 7 else None) for i, (p, f, g) in enumerate(rows)]
    got = filter_audit.audit_filters(table, {f: F.col("mask").contains(f) for f in "PQRS"}, F.col("part"), {"lost": F.col("kept")})
    assert {tuple(r) for r in got.collect()} == brute_audit(rows, "PQRS")
    assert got.count() == 3 * 24 * 4
    assert filter_audit.audit_filters(table.limit(0), {"P": F.col("kept")}, F.col("part"), {}).collect() == []


def test_text_checks(spark):
    texts = [(1, None), (2, ""), (3, "a b " * 30), (4, " ".join(f"w{i}" for i in range(50))), (5, "A" * 6 + "b" * 94),
             (6, "A" * 5 + "ä" * 95), (7, "a b " * 30), (7, "a b " * 30), (None, "a b " * 30), (8, "half & half"), (9, " x\ty\n")]
    got = filter_audit.text_checks(spark.createDataFrame(texts, "doc_id long, text string")).collect()

    def want(doc_id, text):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        return (doc_id, len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
                doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in texts))

    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(repr(want(*t)) for t in texts)


def test_audit_of_stored_documents(spark, small_dir):
    rows = queries.filter_interactions(spark, small_dir).collect()
    parts = read_table(spark, small_dir, "documents").select(F.coalesce("source", F.lit(""))).distinct().count()
    assert len(rows) == 600 * parts
    ends = {(r.part, r.kept) for r in rows if r.step == 5}
    assert len(ends) == parts  # what survives all filters doesn't depend on their order


# ---- aligned tokenizers -------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def token_bytes(a, b):
    """The bytes of every token; A shows each byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(plain)))}
    return ({i: bytes(shown[c] for c in t) for t, i in a.get_vocab().items() if t != "<|endoftext|>"},
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
             for i in range(b.get_piece_size())])


def brute_alignment(rows, a, b):
    bytes_a, bytes_b = token_bytes(a, b)
    counts, found = collections.Counter(), []
    for doc_id, text in rows:
        sides = []
        for ids, names in ((a.encode(" " + text, add_special_tokens=False).ids, bytes_a), (b.encode(text), bytes_b)) if text else ():
            ends = list(itertools.accumulate(len(names[i]) for i in ids))
            sides.append([(e - len(names[i]), e, i) for e, i in zip(ends, ids)])
            if b"".join(names[i] for i in ids) != (" " + text).encode():
                sides = [[], []]
                break
        x, y = sides or ([], [])
        links, groups, low = [], [], 0
        for cut in sorted({e for _, e, _ in x} & {e for _, e, _ in y}):
            u, v = ([t for t in side if low <= t[0] and t[1] <= cut] for side in (x, y))
            links += [(s[2], t[2]) for s in u for t in v if max(s[0], t[0]) < min(s[1], t[1])]
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in (u, v)))
            low = cut
        counts.update(links)
        found.append((doc_id, len(x), len(y), len(groups), links, ";".join(groups)))
    best = collections.defaultdict(int)
    for (_, t), n in counts.items():
        best[t] = max(best[t], n)
    return sorted((i, n, m, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(text.encode()).hexdigest() if n else "") for i, n, m, g, links, text in found)


def test_alignment_equals_brute_force(spark, sf_dir, tokenizers, monkeypatch):
    odd = ["", None, " ", "a ", "  a  b  ", "a▁b", "x\x00y", "<s> <|endoftext|> <0x0A> <unk>", "\n\n a\t b \r\n", "日本語の テキスト",
           "😀😀 ẞ ﬁ", "a" * 3000, "ab " * 2000, "I'll don't 'S", "é é ", " " * 50, "Ⅷ ½   x", "same text", "same text"]
    rows = [(i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, token_alignment.align_tokenizers(table).collect())) == brute_alignment(rows, *tokenizers)
    # Small chunks, so that pairs are spread over many.
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", 2000)
    docs = read_table(spark, sf_dir, "documents").where(F.length("text") < 1500).select("doc_id", "text")
    want = brute_alignment([tuple(r) for r in docs.collect()], *tokenizers)
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs).collect())) == want
    assert token_alignment.align_tokenizers(table.limit(0)).collect() == []


def test_pairs_know_their_documents(spark):
    rows = [(1, "x x x"), (2, "x"), (3, "y")]
    counts = token_alignment.pair_counts(token_alignment.index_links(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted((r.documents, r.links) for r in counts.collect()) == [(1, 1), (2, 4)]
