import hashlib
import random
from collections import Counter

import pytest

from feedlake.llm import repeated_passages as rp

SCHEMA = "doc_id bigint, text string, row string, core string, at int"


def _expected(docs):
    texts = [(d[1] or "").encode() for d in docs]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    out = []
    for doc, text in zip(docs, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((-1 if doc[0] is None else doc[0], len(text), sum(gone), len([g for g in gone.split(b"\0") if g]), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _docs(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [text(n) for n in (330, 360, 380, 399, 400, 401, 500, 1500)]
    docs = []
    for i in range(120):
        parts = [text(rng.choice([0, 1, 50, 300, 900]))]
        for _ in range(rng.choice([0, 1, 2])):
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, 3, 100])
            parts += [passage[cut:], text(rng.choice([0, 1, 200]))]
        docs.append((i, "".join(parts), "x", None, 1))
    docs += [(200, "spam " * 300, "x", None, 1), (201, "a" * 1000, "x", None, 1), (202, "a" * 399, "x", None, 1), (203, "b" * 401, "x", None, 1),
             (204, "c" * 400, "x", None, 1), (205, None, "x", None, 1), (206, "", "x", None, 1), (None, docs[0][1], "x", None, 1), docs[3], docs[4], docs[4]]
    return docs


@pytest.mark.parametrize("contexts, bucket, run", [(10_000, 50_000, 1 << 20), (2, 40, 3000), (0, 10, 1)])
def test_equals_comparing_all_passages(spark, tmp_path, monkeypatch, contexts, bucket, run):
    """Also with tiny runs and buckets, and with beginnings that are counted passage by passage."""
    for name, value in (("GROUP_CONTEXTS", contexts), ("BUCKET_SUFFIXES", bucket), ("RUN_BYTES", run), ("HOT_SHARE", 30 if contexts == 2 else 1000)):
        monkeypatch.setattr(rp, name, value)
    docs = _docs(contexts)
    result = rp.remove_repeated_passages(spark.createDataFrame(docs, SCHEMA).repartition(5), str(tmp_path / "a"))
    assert result.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in result.collect()) == _expected(docs)


def test_no_documents(spark, tmp_path):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA), str(tmp_path / "a")).count() == 0


def test_every_start_has_one_anchor_also_in_long_texts(monkeypatch):
    rng = random.Random(5)
    text = bytes(rng.randrange(97, 101) for _ in range(9000)) + b"z" * 900
    for piece in (1 << 18, 1000):
        monkeypatch.setattr(rp, "_PIECE", piece)
        starts = [(start, at) for at, first, last in rp.find_anchors(text) for start in range(first, last + 1)]
        assert [s for s, _ in starts] == list(range(len(text) - 399))
        assert all(0 <= at - start < rp.SPAN for start, at in starts)
        by_passage = {}
        for start, at in starts:
            assert by_passage.setdefault(text[start:start + 400], at - start) == at - start


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_front_coded_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(12))) for _ in range(rng.randrange(40))) for _ in range(n_runs)]
    packed = [rp.pack_run([(s, 1, 2, 3, 4, 5) for s in run]) for run in runs]
    merged = list(rp.merge_runs([rp.unpack_run(*p) for p in packed]))
    strings = [s for _, s, _ in merged]
    assert strings == sorted(s for run in runs for s in run)
    assert [n for n, _, _ in merged] == [rp.shared_prefix(a, b) for a, b in zip([b"", *strings], strings)]
