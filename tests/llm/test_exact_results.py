"""Operators with exact results against direct computations on made-up rows."""

import hashlib
import os
import re
import sys
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from servicelens.llm import decontaminate, lines, neighbours, repeats, simhash, subwords
from tests.llm.documents import SCHEMA, corpus, frame


def groups(nodes, linked) -> dict:
    """The smallest node that each node can reach."""
    reached = {n: n for n in nodes}
    while True:
        before = dict(reached)
        for a, b in linked:
            reached[a] = reached[b] = min(reached[a], reached[b])
        if before == reached:
            return reached


def collected(df, *columns) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows = corpus(seed)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i, w in sorted(words.items()):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < i for k in range(50)}
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    assert sum(n for _, _, n in expected.values()) > 500
    assert collected(repeats.remove_repeats(frame(spark, rows)), "text", "n_words", "n_removed") == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_lines(spark, seed):
    rows = corpus(seed)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, t in rows:
        parts = (t or "").split("\n")
        kept = [p for p in parts if len(key(p)) < 20 or len(holders[key(p)]) < 3 or max(holders[key(p)]) == i]
        expected[i] = ("\n".join(kept), len(parts), len(parts) - len(kept))
    assert sum(n for _, _, n in expected.values()) > 5
    got = lines.drop_shared_lines(frame(spark, rows), batches=5)
    assert collected(got, "text", "n_lines", "n_dropped") == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination(spark, seed):
    rows = corpus(seed)
    texts = [t for _, t in rows if t and len(t) < 5_000]
    items = [(f"i{n}", t[n * 3 : n * 3 + 150]) for n, t in enumerate(texts[::4])]
    items += [("short", "One"), ("short2", texts[5].split()[0] + " " + texts[5].split()[1]), ("none", None), ("blank", " ., "), ("i0", items[0][1]), ("i1", "other words")]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, t in items:
        w = split(t)
        size = min(13, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[at : at + size])].add(item)
    expected = {}
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if (run := tuple(w[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[run]
        expected[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    assert len({e[3] for e in expected.values()}) == 2
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert collected(decontaminate.decontaminate(frame(spark, rows), benchmark), "n_words", "n_hit", "items", "contaminated") == expected
    empty = collected(decontaminate.decontaminate(frame(spark, rows), benchmark.limit(0)), "n_hit", "items", "contaminated")
    assert set(map(str, empty.values())) == {"(0, [], False)"}


def test_fingerprint_links_are_not_broadcast(spark):
    prints = spark.createDataFrame([(i << 9,) for i in range(64)], "print long")
    links = simhash._links(prints, 2)
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
    got = {(r["home"], r["print"]) for r in links.collect()}
    assert got == {(a << 9, b << 9) for a in range(64) for b in range(a + 1, 64) if (a ^ b).bit_count() <= 2}


def test_simhash_groups(spark):
    rows = corpus(3)
    changed = [t for _, t in rows if t and len(t.split()) > 150][:20]
    rows += [(3_000_000 + i, t + " end") for i, t in enumerate(changed)]
    prints = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert any(prints[a] != prints[b] for a, b in linked)
    reached = groups(ids, linked)
    got = collected(simhash.near_duplicates(frame(spark, rows)), "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", reached[i]) for i in ids}


def test_fingerprints_within_the_distance_always_meet():
    chance = np.random.default_rng(5)
    prints = chance.integers(-(2**63), 2**63 - 1, 3000)
    near = prints.copy()
    for _ in range(2):
        near ^= np.left_shift(np.int64(1), chance.integers(0, 64, len(prints)))
    index, home = simhash.anchors(prints, 0)
    assert sorted(index) == list(range(len(prints)))
    visited = set(zip(*(x.tolist() for x in simhash.anchors(near, 2))))
    assert all(pair in visited for pair in zip(index.tolist(), home.tolist()))


def test_subwords_remember_few_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = subwords.ChunkEncoder(file.read())
    for first in range(0, 400_000, 20_000):
        encoder.encode([" ".join(f"w{n}" for n in range(first, first + 20_000)).encode()])  # made-up words
    held = [*encoder.words.items(), *encoder.older_words.items()]
    assert sum(map(sys.getsizeof, (part for item in held for part in item))) < 35_000_000


def test_subwords_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.no_truncation()
    plain.no_padding()
    rows = corpus(4) + [(5_000_000, "I'LL don't <|endoftext|> a<|startoftext|>b É ΟΔΟΣ\x00 İ ̸x 漢字 👍🏽")]
    expected = {}
    for i, t in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids
        expected[i] = (len(ids), np.array(ids, "<u4").tobytes(), plain.decode(ids, skip_special_tokens=False))
    got = collected(subwords.encode_documents(frame(spark, rows), file), "n_tokens", "ids", "decoded")
    assert {i: (n, bytes(b), d) for i, (n, b, d) in got.items()} == expected
    assert len(subwords.cut_points(" ".join(t or "" for _, t in rows).encode())) > 50


def test_embedding_neighbours(spark):
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(6, 16))
    vectors = [c + chance.normal(size=16) * s for c in centres for s in (0.05, 0.1, 0.2, 0.3) for _ in range(12)] + list(chance.normal(size=(150, 16)))
    rows = [(i * 3 + 1, (v * chance.uniform(0.1, 9)).astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(5_000 + i, rows[0][1]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows += [(6_000 + i, v) for i, v in enumerate(odd)]
    known = {i: np.array(v, float) for i, v in rows if i < 6_000}
    unit = {i: v / np.linalg.norm(v) for i, v in known.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    reached = groups([i for i, _ in rows], linked)
    got = neighbours.link_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == len(rows)
    links = {r["vec_id"]: r["n_links"] for r in got}
    counts = defaultdict(int)
    for a, b in linked:
        counts[a] += 1
        counts[b] += 1
    assert all(links[i] <= counts[i] for i in links) and sum(links.values()) >= 0.95 * 2 * len(linked) > 1000
    assert np.mean([reached[r["vec_id"]] == r["component_id"] for r in got]) > 0.95
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_links_across_many_cells(spark):
    chance = np.random.default_rng(3)
    vectors = np.repeat(chance.normal(size=(3_000, 32)), 4, axis=0)
    vectors += chance.normal(size=vectors.shape) * np.tile([0.1, 0.2, 0.25, 0.3], 3_000)[:, None]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(neighbours.fit_grid(units, len(units)).codebooks[0]) ** 2 >= 25
    expected = np.concatenate([(part @ units.T >= 0.9).sum(axis=1) - 1 for part in np.split(units, 12)])
    got = neighbours.link_neighbours(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()
    links = np.array([r["n_links"] for r in sorted(got, key=lambda r: r["vec_id"])])
    recall = links.sum() / expected.sum()
    print(f"recall {recall:.4f} of {expected.sum() // 2} links")
    assert (links <= expected).all() and expected.sum() > 10_000 and recall >= 0.9


def test_grid_visits_cells_in_order():
    first, second = np.sort(np.random.default_rng(2).normal(size=(2, 9)), axis=1)
    sums = [first[i] + second[j] for i, j in neighbours.multi_sequence(first, second, 81)]
    assert np.allclose(sums, np.sort((first[:, None] + second).ravel()))


def test_empty_tables_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    jobs = [
        repeats.remove_repeats,
        lines.drop_shared_lines,
        simhash.near_duplicates,
        lambda d: decontaminate.decontaminate(d, benchmark),
        lambda d: subwords.encode_documents(d, file),
    ]
    some = frame(spark, [(None, "some words and some more"), (None, None), (1, "some words and some more"), (1, "some words and some more")])
    for job in jobs:
        assert job(none).count() == 0
        assert sorted(str(r["doc_id"]) for r in job(some).collect()) == ["1", "1", "None", "None"]
    assert neighbours.link_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_digests_follow_the_texts(spark):
    rows = [(1, "a b"), (2, None)]
    got = {r["doc_id"]: r["kept_sha256"] for r in repeats.report(frame(spark, rows)).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_texts_that_share_an_id_keep_their_own_words(spark):
    line, other = "this line stands in several files", "a line of which two files have copies"
    rows = [(1, f"{line}\nfirst"), (1, f"only here, in a second text\n{line}"), (2, f"{other}\n{line}"), (2, f"{other}\n{line}"), (3, f"{line}\n{other}")]
    got = sorted((r["doc_id"], r["text"]) for r in lines.drop_shared_lines(frame(spark, rows)).collect())
    assert got == [(1, "first"), (1, "only here, in a second text"), (2, other), (2, other), (3, f"{line}\n{other}")]

    passage, own, more = (" ".join(f"{name}{i}" for i in range(60)) for name in ("p", "q", "r"))
    rows = [(1, passage), (2, f"{passage} {own}"), (2, f"{own} {more}"), (3, passage), (3, more), (4, f"x {more}"), (4, f"x {more}")]
    got = sorted((r["doc_id"], r["text"]) for r in repeats.remove_repeats(frame(spark, rows)).collect())
    assert got == [(1, passage), (2, own), (2, f"{own} {more}"), (3, ""), (3, ""), (4, "x"), (4, "x")]
