"""Similarity join, exact deduplication and near-duplicate vectors against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roadtier.llm import exact_dedup, fuse_filter, near_vectors, ngram_join
from roadtier.llm.components import connected_components, star_links


def _sets(texts, width):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        out.append(grams or ({tuple(words)} if words else set()))
    return out


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _edited_texts():
    """Made-up texts: families of edited copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "ünd"]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "a b c d e", "a b c d e", "x " * 500]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 160))
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + rng.choices(words, k=15)))
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_components_match_all_pairs(spark, width, percent):
    texts = _edited_texts()
    sets = _sets(texts, width)
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(docs, width, percent).collect()}
    want = _components(range(len(texts)), linked)
    assert got == {i: (len(sets[i]), want[i]) for i in want}


def _numbered(sets):
    """What a tile holds of each set: its size, its tokens from rare to common, and how many sets hold each."""
    holders = Counter(t for s in sets for t in s)
    ordered = [sorted((holders[t], t) for t in s if holders[t] > 1) for s in sets]
    sizes = np.array([len(s) for s in sets])
    return sizes, [np.array([t for _, t in o], np.int64) for o in ordered], [np.array([d for d, _ in o], np.int64) for o in ordered]


@pytest.mark.parametrize("percent", [60, 80, 85, 100])
def test_prefixes_find_every_similar_pair(percent):
    rng = random.Random(percent)
    sets = []
    for _ in range(25):
        base = rng.sample(range(400), rng.randint(1, 60))
        sets += [set(base) - set(rng.sample(base, rng.randint(0, len(base) // 5))) | set(rng.sample(range(400), rng.randint(0, 3))) for _ in range(6)]
    sets = [s for s in sets if s]
    sizes, tokens, dfs = _numbered(sets)
    usable = [i for i, t in enumerate(tokens) if len(t) * 100 >= len(sets[i]) * percent]
    sizes, tokens, dfs = sizes[usable], [tokens[i] for i in usable], [dfs[i] for i in usable]
    linked = [(a, b) for (a, i), (b, j) in combinations(enumerate(usable), 2) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    candidates = set(zip(*(x.tolist() for x in ngram_join.candidate_pairs(sizes, tokens, dfs, percent)), strict=True))
    assert linked and set(linked) <= candidates
    group = ngram_join.linked_groups(sizes, tokens, dfs, percent)
    want = _components(range(len(usable)), linked)
    assert {(a, b) for a, b in combinations(range(len(usable)), 2) if group[a] == group[b]} == {(a, b) for a, b in combinations(want, 2) if want[a] == want[b]}


def test_texts_that_share_boilerplate_are_not_all_candidates():
    # Half of each set is common to all, the other half its own or shared with one near copy.
    common = set(range(100))
    sets = [common | {1000 * (i // 2) + 500 + j for j in range(100)} for i in range(200)]
    left, right = ngram_join.candidate_pairs(*_numbered(sets), 80)
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == [(i, i + 1) for i in range(0, 200, 2)]


def test_join_of_nothing_and_of_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.jaccard_components(empty).count() == 0
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in ngram_join.jaccard_components(docs).collect()), key=str)
    assert got == [(3, 2, 3), (3, 2, 3), (None, 0, None), (None, 2, 3)]


def test_a_block_of_many_tiles_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_TILE", 8)
    texts = [" ".join(f"w{j}" for j in range(i, i + 60)) for i in range(0, 60, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.component_id for r in ngram_join.jaccard_components(docs, 2, 90).collect()}
    assert got == {0}


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(900, 901), (950, 950)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900, 950: 950}


@pytest.mark.parametrize("n, m", [(400, 150), (400, 390), (50, 600), (2, 1)])
def test_star_links_keep_components(n, m):
    rng = np.random.default_rng(n + m)
    ends = rng.integers(0, n, (2, m)) * 7 - 900
    a, b = star_links(*ends)
    want = _components(np.unique(ends).tolist(), ends.T.tolist())
    assert dict(zip(a.tolist(), b.tolist(), strict=True)) == {k: v for k, v in want.items() if k != v}
    path = np.arange(5000)
    assert (star_links(path[1:], path[:-1])[1] == 0).all()


def test_fuse_filter_never_misses():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 5000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        built = fuse_filter.build(keys)
        assert fuse_filter.contains(built, keys).all()
        assert fuse_filter.contains(built, rng.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.001


def test_exact_copies_across_snapshot_and_batch(spark):
    old = [(1, "a  b"), (2, "c"), (5, "c")]
    new = [(7, "a\tb"), (8, None), (9, ""), (10, "C"), (10, "C"), (None, "c")]
    schema = "doc_id long, text string"
    found = exact_dedup.duplicates(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    got = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found.collect()))
    assert got == [
        (0, 2, 3, False), (1, 1, 2, True), (2, 2, 3, True), (5, 2, 3, False), (7, 1, 2, False),
        (8, 8, 2, True), (9, 8, 2, False), (10, 10, 2, True), (10, 10, 2, True),
    ]
    nothing = spark.createDataFrame([], schema)
    assert exact_dedup.duplicates_by_age(nothing).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(11)
    rows = []
    for family in range(12):
        base = rng.normal(size=24)
        rows += [(base + rng.normal(size=24) * 0.03).tolist() for _ in range(8)]
    vectors = [(i, v, i % 2) for i, v in enumerate(rows)]
    vectors += [(200, rows[0], 0), (201, rows[0], None), (202, None, 0), (203, [0.0] * 24, 0), (204, [float("nan")] * 24, 0), (205, [], 0)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.similar_vectors(table).collect()}

    usable = {i: np.array(v, np.float32).astype(float) for i, v, label in vectors if label is not None and v and np.isfinite(v).all() and any(v)}
    label = {i: b for i, _, b in vectors}
    linked = [
        (a, b) for a, b in combinations(usable, 2)
        if label[a] == label[b] and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98
    ]
    root = _components(label, linked)
    assert sum(n for n, _, _ in got.values()) >= 0.95 * 2 * len(linked) > 0
    assert {i: c for i, (_, c, _) in got.items()} == root
    assert all(kept == (i == c) for i, (_, c, kept) in got.items())
