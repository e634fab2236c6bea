import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from feedlake.llm import exact_copies as copies
from feedlake.llm import simhash
from feedlake.llm.components import components

SCHEMA = "doc_id bigint, text string, keep_id string, fingerprint string"


def _docs(spark, rows):
    # Two extra columns share names with result columns.
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def _words(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n))


def _low(text):
    return (text or "").encode().lower()


ROWS = [
    (1, "The same text"), (7, "the SAME text"), (3, "the same  text"), (4, ""), (5, None), (6, "É"), (8, "é"),
    (9, "twice"), (9, "twice"), (None, "the same text"), (None, "no id"), (2, "x" * 300_000), (10, "X" * 300_000),
]


def test_exact_copies_equal_a_grouping_by_text(spark, scratch):
    rng = random.Random(1)
    rows = ROWS + [(100 + i, _words(rng, 2)) for i in range(400)] + [(1000 + i, "Hot text") for i in range(300)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[_low(text)].append(-1 if doc_id is None else doc_id)
    got = copies.exact_copies(_docs(spark, rows).repartition(7), scratch).collect()
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(list)
    for r in got:
        ids = by_digest[r.text_sha256]
        assert (r.group_size, -1 if r.keep_id is None else r.keep_id) == (len(ids), max(ids))
        kept[r.text_sha256] += [r.doc_id] * r.kept
    assert {d: [-1 if i is None else i for i in k] for d, k in kept.items()} == {d: [max(i)] for d, i in by_digest.items()}


def test_exact_copies_of_an_empty_table(spark, scratch):
    assert copies.exact_copies(_docs(spark, []), scratch).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_filters_merge_losslessly(n):
    rng = np.random.default_rng(n)
    parts = [rng.integers(0, 1 << 12, n, np.uint64) << np.uint64(40) for _ in range(3)]
    packed = [copies.pack_filter(*np.unique(p, return_counts=True), width=56) for p in parts]
    values, counts = copies.merge_filters(packed, 56)
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (values == expected[0]).all() and (counts == expected[1]).all()


def _slow_fingerprint(text, n=3):
    words = _low(text).split()
    shingles = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_a_bitwise_count(monkeypatch):
    rng = random.Random(2)
    for text in ["", "  \n", "one", "one two", "a b c", "A\x0bB\x0cC d\u00a0e", _words(rng, 500)]:
        assert simhash.fingerprint(text.encode()) == _slow_fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE", 16)
    text = _words(rng, 300)
    assert simhash.fingerprint(text.encode()) == _slow_fingerprint(text)


def _roots(values, links):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_links_connect_what_all_pairs_connect(radius):
    rng = random.Random(radius)
    groups, values = [], []
    for g in range(30):
        centres = [rng.getrandbits(64) for _ in range(3)]
        members = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (2**64 - 1) for c in centres for _ in range(rng.choice([0, 1, 60]))}
        values += members or {rng.getrandbits(64)}
        groups += [g] * max(1, len(members))
    fps, ids = np.array(values, np.uint64), np.array(groups)
    left, right = simhash.spanning_links(fps, ids, radius)
    got = _roots(values, [(a % 2**64, b % 2**64) for a, b in zip(left, right)])
    near = [(a, b) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if groups[i] == groups[j] and (a ^ b).bit_count() <= radius]
    assert got == _roots(values, near)


def test_near_duplicates_equal_all_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 8)  # makes groups span several slices
    rng = random.Random(3)
    rows = list(ROWS)
    for i in range(12):
        words = _words(rng, 400).split()
        for k in range(rng.choice([1, 2, 25])):
            changed = list(words)
            for _ in range(k % 4):
                changed[rng.randrange(len(words))] = "zz"
            rows.append((1000 + 50 * i + k, " ".join(changed)))
    prints = [_slow_fingerprint(t) for _, t in rows]
    links = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]
    root = _roots(prints, links)
    smallest = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            smallest[root[p]] = min(doc_id, smallest.get(root[p], doc_id))
    expected = sorted((str(d), f"{p:016x}", str(smallest.get(root[p]))) for (d, _), p in zip(rows, prints))
    got = simhash.near_duplicates(_docs(spark, rows), scratch)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got.collect()) == expected
    assert len({e[2] for e in expected}) < len({e[1] for e in expected})


def test_near_duplicates_of_an_empty_table(spark, scratch):
    assert simhash.near_duplicates(_docs(spark, []), scratch).count() == 0


def test_components_of_chains_stars_and_loops(spark, scratch):
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(300, 301), (301, 302), (302, 300), (300, 300)]
    got = components(spark.createDataFrame(links, "a bigint, b bigint"), scratch)
    expected = _roots({v for link in links for v in link}, links)
    named = defaultdict(set)
    for node, root in got.collect():
        named[root].add(node)
    wanted = defaultdict(set)
    for node, root in expected.items():
        wanted[root].add(node)
    assert sorted(map(sorted, named.values())) == sorted(map(sorted, wanted.values()))
    assert all(root in nodes for root, nodes in named.items())
