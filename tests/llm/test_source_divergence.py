import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlake.llm import source_divergence as sd

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"


def _expected(docs):
    groups, in_docs = {}, {}
    for _, text, lang, source, *_ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        in_docs.setdefault(lang or "", Counter()).update(set(words))
    kept = {lang: [w for w, n in c.items() if n >= 10] for lang, c in in_docs.items()}

    def shares(lang, counts):
        total = sum(counts[w] for w in kept[lang])
        return {w: 1 + 10**9 * (counts[w] + 2) // (total + 2 * len(kept[lang])) for w in kept[lang]}

    price = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for (lang, source), counts in groups.items():
        own = shares(lang, counts)
        whole = shares(lang, sum((c for (g, _), c in groups.items() if g == lang), Counter()))
        pairs = {s: sum(price(own[w], q) for w, q in shares(lang, c).items()) for (g, s), c in groups.items() if g == lang and s != source}
        terms = {w: price(own[w], whole[w]) for w in own if counts[w] and own[w] > whole[w]}
        for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
            ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def _docs(seed):
    rng = random.Random(seed)
    words = ["tree", "Tree", "été", "Été", "naïve", "日本", "a b", "x1y", "don't", "\U0001f600", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = []
    for i in range(400):
        source = rng.choice(["hot", "hot", "s1", "s2", "é", "￮", "\U0001f600", None, ""])
        some = words if source != "s1" else words[::3]
        docs.append((i, rng.choice([" ", "\n", "--"]).join(rng.choice(some) for _ in range(rng.choice([0, 3, 30]))), rng.choice(["en", "fr", None]), source, "x", 1))
    docs += [(400, None, "en", "silent", "x", 1), (401, "rare words only", "rare", "a", None, None), (402, "", "rare", "b", None, None), docs[0], docs[0]]
    return docs


@pytest.mark.parametrize("block", [1 << 16, 4])
def test_audit_equals_exact_arithmetic(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    monkeypatch.setattr(sd, "HELD_ROWS", 10 * block)
    docs = _docs(block)
    assert sorted(map(tuple, sd.audit_sources(spark.createDataFrame(docs, SCHEMA), str(tmp_path / "a")).collect())) == _expected(docs)


def test_no_documents(spark, tmp_path):
    assert sd.audit_sources(spark.createDataFrame([], SCHEMA), str(tmp_path / "a")).count() == 0


def test_galloping_finds_the_common_ids():
    rng = np.random.default_rng(1)
    for size_a, size_b in [(0, 5), (1, 1), (3, 5000), (700, 900), (2000, 2000)]:
        a, b = (np.sort(rng.choice(9000, n, replace=False)) for n in (size_a, size_b))
        for step in (1, 7, 256):
            in_a, in_b = sd.gallop(a, b, step)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_of_huge_counts_are_exact():
    counts = [0, 1, 7 * 10**9, 10**14]
    assert sd.shares(np.array(counts), 3 * 10**14, 10**6).tolist() == [1 + 10**9 * (c + 2) // (3 * 10**14 + 2 * 10**6) for c in counts]


def test_packed_terms_come_back():
    ids, counts = np.array([0, 3, 4, 70_000]), np.array([1, 300, 2**40, 5])
    back = sd.unpack_terms(sd.pack_terms(ids, counts))
    assert back[0].tolist() == ids.tolist() and back[1].tolist() == counts.tolist()
    assert [len(x) for x in sd.unpack_terms(None)] == [0, 0]
