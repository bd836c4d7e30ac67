"""Text operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplake.llm import (contamination, language, licenses, near_duplicates, queries, shards, tokens, top_products,
                          toxicity, url_rules, warc)
from shoplake.llm.license_texts import LICENSES, MIT
from shoplake.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = "doc_id long, text string, score string, rule string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts(spark, rows):
    """Made-up documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in rows], TEXTS)


ODD = [(1, None), (2, ""), (3, " \n"), (4, "a"), (None, "a b c"), (5, "word " * 30_000), (6, "Ünï çödé 中文 😀"), (6, "other")]


def test_contamination_equals_brute_force(spark):
    run = " ".join(f"w{i}" for i in range(30))
    docs = ODD + [(10, "x " + run.upper() + " y"), (11, "w1 w2 w3 w4 w5 w6 w7 w8 w9 gap w10 w11"), (12, run + " " + run)]
    items = [(1, run), (2, "a"), (3, None), (4, "W5 w6 w7"), (None, "w1 w2"), (5, run)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            windows = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if n else set()
            at = [j for j in range(len(own) - n + 1) if tuple(own[j:j + n]) in windows] if n else []
            hit.update(k for j in at for k in range(j, j + n))
            found |= {item} if at and item else set()
        want.append((i, len(own), len(hit), sorted(found)))
    got = contamination.find_contamination(texts(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()], key=key) == sorted(want, key=key)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_contamination(texts(spark, docs), empty).where("n_hit > 0").count() == 0


def test_near_duplicates_equal_brute_force(spark, small_dir):
    docs = [tuple(r) for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    base = [f"t{i}" for i in range(60)]
    # Chains of small edits: neighbours are linked, the ends are not.
    docs += [(5000 + n, " ".join([f"e{i}" if i < 2 * n else w for i, w in enumerate(base)])) for n in range(9)]
    docs += [(6000 + i, t) for i, t in enumerate([None, "", "one", "ONE", "a b", "a b"])]
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    got = near_duplicates.near_duplicates(texts(spark, docs), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_tokens_equal_the_library(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + [(7, "it's 'she'll  we've\n\n 'sword ''s 12½ 　x\x1c"), (8, "!?" * 500), (9, "<|endoftext|>")]
    rows += [tuple(r) for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    got = tokens.decode(tokens.encode(texts(spark, rows))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.score == "own"


def test_archives_survive_damage():
    # Made-up records; damage is done to them on purpose.
    import hashlib
    import zlib
    payloads = [b"<p>%d</p>" % i * 40 for i in range(6)]
    records = [warc.record_bytes(f"urn:page:{i}", None, p, hashlib.sha256(p).hexdigest(), "2026-01-01T00:00:00Z")
               for i, p in enumerate(payloads)]
    broken = bytearray(b"".join(records))
    at = len(records[0]) + len(records[1]) // 2
    broken[at] ^= 255
    found = list(warc.salvage(bytes(broken) + b"rest"))
    assert [r["record_id"] for r in found if "record_id" in r] == [f"urn:page:{i}" for i in (0, 2, 3, 4, 5)]
    gaps = [(r["offset"], r["length"]) for r in found if "problem" in r]
    assert gaps == [(len(records[0]), len(records[1])), (len(broken), 4)]
    plain = b"".join(zlib.decompress(r, 31) for r in records).replace(payloads[3], payloads[2])
    assert [r["record_id"][-1] for r in warc.salvage(plain) if "record_id" in r] == list("01245")


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 50
    pages = spark.createDataFrame([(1, "http://a/ b", long), (2, None, long), (3, "x", None), (4, "x", "s"), (5, "x", "s")],
                                  "page_id long, url string, html string")
    path = os.path.join(scratch, "archives")
    warc.write_archives(pages, path)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload).decode())
           for r in warc.read_archives(spark, path).collect()}
    size = len(long.encode())
    assert got == {"urn:page:1": ("response", None, size, long), "urn:page:2": ("revisit", "urn:page:1", size, ""),
                   "urn:page:3": ("response", None, 0, ""), "urn:page:4": ("response", None, 1, "s"),
                   "urn:page:5": ("response", None, 1, "s")}


def test_url_rules(spark):
    rules = spark.createDataFrame([("block", "bad.org", ""), ("allow", "bad.org", "/ok"), ("block", "x.bad.org", "/ok/no"),
                                   (None, "org", "/")], "verdict string, host string, path string")
    urls = {"http://BAD.org": "block", "http://a.bad.org/ok?q": "allow", "http://x.bad.org/ok/no": "block",
            "http://notbad.org/": "allow", None: "allow", "bad.org/": "allow", "": "allow"}
    pages = spark.createDataFrame([(u, "own") for u in urls] * 2, "url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls) and all(r.verdict == urls[r.url] for r in got)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_shards_are_even_and_gapless(spark):
    # A third of the rows are copies of one text.
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 30)) for i in range(3000)] + ODD[:4]
    got = shards.shard_by_bytes(texts(spark, rows), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert shards.shard_by_bytes(texts(spark, []), 8).count() == 0


def test_top_products_equal_brute_force(spark):
    random = np.random.RandomState(2)
    rows = [(i, [float(x) for x in random.normal(0, 1, 8)]) for i in range(500)] + [(i, [0.5] * 8) for i in range(500, 800)]
    odd = [(900, None), (905, [1.0, None]), (910, [float("nan")]), (915, [float("inf")]), (920, [])]
    got = top_products.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                    F.col("vec_id") % 5 == 0, k=7).collect()
    ids, v = np.array([i for i, _ in rows]), np.floor(64 * np.array([x for _, x in rows])).astype(int)
    want = set()
    for i in range(0, 800, 5):
        scores = v @ v[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        want |= {(i, n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_top_products_send_no_vectors_to_all_tasks(spark):
    """What Spark collects and sends to every task has to stay small, however many queries there are."""
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(60)]
    found = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 9)
    plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sent = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    columns = {c.split("#")[0] for s in sent for c in s.split(", ")}
    assert columns <= {"group", "at", "near", "far", "centre"}


def test_top_products_of_repeated_queries(spark):
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(60)]
    find = lambda rows: sorted(tuple(r) for r in top_products.top_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=6).collect())
    assert find(rows + rows[:1] * 3) == find(rows)


def test_licenses(spark):
    rows = ODD + [(20, "The MIT Licence\n\nCopyright (c) 2001 A. Nobody\n\n" + MIT.upper().replace(",", " ,")),
                  (21, MIT + " Except on Sundays."), (22, "x\nReleased under the MIT License.")]
    got = {r.doc_id: (r.license, r.notices) for r in
           licenses.find_licenses(texts(spark, rows), licenses.known_licenses(spark)).where("doc_id >= 20").collect()}
    assert got[20][0] == "MIT" and got[21] == (None, []) and got[22] == (None, ["MIT"]) and LICENSES


def test_licenses_with_usual_headings(spark):
    # Made-up holders; the headings are those that licence files usually have.
    headings = [("MIT", "MIT License\n\nCopyright (c) 2001 A. Nobody"), ("MIT", "The MIT License (MIT)\r\n\r\nCopyright © 2001 A"),
                ("MIT", "# MIT License\n\nCopyright A. Nobody and others"), ("MIT", "Copyright 2001 A. Nobody\n\nMIT License"),
                ("ISC", "ISC License\n\nCopyright (c) 2001, A. Nobody"), ("ISC", "The ISC License"),
                ("0BSD", "BSD Zero Clause License\n\nCopyright (c) 2001 A"), ("0BSD", "Zero-Clause BSD\n============="),
                ("BSD-2-Clause", "BSD 2-Clause License\n\nCopyright (c) 2001, A. Nobody\nAll rights reserved."),
                ("BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License\n\nCopyright (c) 2001, A\nAll rights reserved.'),
                ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2001, A. Nobody")]
    bodies = dict(LICENSES)
    rows = [(i, f"{heading}\n\n{bodies[name]}\n") for i, (name, heading) in enumerate(headings)]
    rows += [(100, "中文\nCopyright (c) 2001 A\n\n" + MIT), (101, MIT + "\nAnother License\n"), (102, "MIT License")]
    got = {r.doc_id: (r.license, r.notices) for r in
           licenses.find_licenses(texts(spark, rows), licenses.known_licenses(spark)).collect()}
    assert [got[i][0] for i in range(len(headings))] == [name for name, _ in headings]
    assert got[100][0] is None and got[101][0] is None and got[102] == ("MIT", ["MIT"])


def test_long_licenses(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    bodies = []
    for name in names:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            bodies.append(file.read())
    # Made-up copies: whole, without the advice after the terms, with the project's own copyright line, and changed.
    rows = [(i, text) for i, text in enumerate(bodies)]
    rows += [(100 + i, text.split("END OF TERMS AND CONDITIONS")[0]) for i, text in enumerate(bodies[:4])]
    rows += [(200, bodies[0].replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2001 A. Nobody")),
             (201, bodies[2].replace("https:", "http:")), (202, bodies[0].replace("perpetual", "yearly"))]
    got = {r.doc_id: r.license for r in
           licenses.find_licenses(texts(spark, rows), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(names))] == names and [got[100 + i] for i in range(4)] == names[:4]
    assert (got[200], got[201], got[202]) == ("Apache-2.0", "GPL-3.0-only", None)


def test_language_and_toxicity_on_held_out_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    docs = read_table(spark, base, "documents")
    found = queries.document_languages(spark, base).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scored = queries.toxic_documents(spark, base).where("held_out").join(read_table(spark, base, "labels"), "doc_id")
    count = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert count[1, 1] > 9 * count.get((1, 0), 0) and count[0, 0] > 30 * count.get((0, 1), 0)


def test_models_without_examples(spark):
    docs = texts(spark, ODD)
    network = language.train_identifier(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, network).collect()} == {"und"}
    classifier = toxicity.train_classifier(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, classifier).collect())


def test_long_words_of_two_letters_stay_apart(spark):
    """Made-up words whose letters alternate so that sums of powers of any base agree modulo 2^64."""
    signs = [i.bit_count() % 2 for i in range(1024)]
    one, two = ("".join("ab"[s ^ swap] for s in signs) for swap in (0, 1))
    rows = spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in tokens.decode(tokens.encode(rows)).collect()}
    assert decoded == {1: one, 2: two}
    assert {r.component_id for r in near_duplicates.near_duplicates(rows, words=4, percent=85).collect()} == {1, 2}


def test_toxic_texts_are_found_in_small_tables(spark, small_dir):
    """Even a few hundred documents suffice to learn the plainest signs, and clean ones stay unmarked."""
    docs, labels = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "labels")
    classifier = toxicity.train_classifier(docs, labels)
    rows = toxicity.score_toxicity(docs, classifier).join(labels, "doc_id").collect()
    found = [r.score >= 0.5 for r in rows if r.toxic == 1]
    wrong = [r.score >= 0.5 for r in rows if r.toxic == 0]
    assert sum(found) >= 0.6 * len(found) and sum(wrong) <= 0.02 * len(wrong)


def test_one_row_of_a_repeated_id_is_kept(spark):
    text = "one two three four five six seven eight nine ten"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "another text"), (3, "again another"), (None, text)],
                                 "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in near_duplicates.drop_near_duplicates(rows).collect()) == [0, 1, 3]


@pytest.mark.parametrize("before, after", [
    ("Commercial users may not rely on this license\n\n", ""),
    ("", "\nAll rights reserved, and no one may copy this without paying.\n")])
def test_a_licence_with_a_condition_is_another(spark, before, after):
    docs = spark.createDataFrame([(1, before + MIT + after), (2, MIT)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert found == {1: None, 2: "MIT"}


@pytest.mark.parametrize("length", ["12, 12", "²", "", "-1"])
def test_salvage_survives_any_length(length):
    """Archive records made up for the test, with lengths that are no numbers."""
    good = warc.record_bytes("urn:page:1", None, b"text", hashlib.sha256(b"text").hexdigest(), "2026-03-04T00:00:00Z")
    plain = zlib.decompress(good, 31)
    revisit = plain.replace(b"WARC-Type: response", b"WARC-Type: revisit").replace(
        b"Content-Length: 4", f"Content-Length: {length}".encode())
    revisit = re.sub(rb"WARC-Block-Digest.*\r\n", b"", revisit)
    head, _, block = revisit.partition(b"\r\n\r\n")
    revisit = re.sub(rb"(?m)^Content-Length: \d+$", f"Content-Length: {len(block) - 4}".encode(), head) + b"\r\n\r\n" + block
    for archive in (revisit + good, plain.replace(b"Content-Length: ", f"Content-Length: {length}".encode()) + good):
        assert [r["record_id"] for r in warc.salvage(archive) if "record_id" in r][-1] == "urn:page:1"


def test_a_damaged_trailer_loses_no_text():
    record = warc.record_bytes("urn:page:1", None, b"text" * 99, hashlib.sha256(b"text" * 99).hexdigest(), "2026-03-04T00:00:00Z")
    archive = record[:-8] + b"damaged!" + record
    assert [r["payload"] for r in warc.salvage(archive) if "payload" in r] == [b"text" * 99] * 2
