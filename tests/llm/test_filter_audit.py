import random
from itertools import permutations

from feedlake.llm.batches import word_pieces
from feedlake.llm.filter_audit import audit_filters

DOCS = "doc_id bigint, text string, lang string, part string, failed int"
LABELS = "doc_id bigint, quality int, toxic int, good string"


def _expected(docs, labels):
    """Every order applied document by document."""
    texts = [d[1] or "" for d in docs]

    def fails(i):
        text, words = texts[i], texts[i].encode().split()
        repeated = any(d[0] is not None and docs[i][0] is not None and d[0] < docs[i][0] and t == text for d, t in zip(docs, texts))
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": repeated}

    failed = [fails(i) for i in range(len(docs))]
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    out, by_filter = [], {}
    for part in {d[2] or "" for d in docs}:
        rows = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i in left if failed[i][name]]
                left = [i for i in left if not failed[i][name]]
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), sum(failed[i][name] for i in rows) - len(gone),
                            sum(failed[i][name] and sum(failed[i].values()) == 1 for i in rows),
                            sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone)))
    return sorted((*row, by_filter[row[0], row[1][row[2] - 1]]) for row in out)


def test_every_order_equals_applying_the_filters_one_by_one(spark, tmp_path):
    rng = random.Random(3)

    def text():
        words = [rng.choice(["tree", "Tree", "été", "a|b"]) if rng.random() < rng.choice([0.1, 0.9]) else f"w{rng.random()}" for _ in range(rng.choice([5, 199, 200, 300]))]
        return rng.choice([" ", "\n", "  ", "\x0b"]).join(words)

    docs = [(i, text(), rng.choice(["en", "fr", None, ""]), "x", 7) for i in range(60)]
    docs += [(60 + i, docs[rng.randrange(5)][1], "en", "x", 7) for i in range(20)]
    docs += [(90, None, "en", "x", 7), (91, "", "de", "x", None), (None, docs[0][1], "en", "x", 7), (3, docs[3][1], docs[3][2], "x", 7)]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 80, 2)]
    report = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(*label, "x") for label in labels], LABELS), str(tmp_path / "a"))
    assert sorted(map(tuple, report.collect())) == _expected(docs, labels)


def test_no_documents_or_labels(spark, tmp_path):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels, str(tmp_path / "a")).count() == 0
    one = spark.createDataFrame([(1, "word", "en", None, None)], DOCS)
    assert audit_filters(one, labels, str(tmp_path / "b")).count() == 600


def test_long_texts_are_cut_between_words():
    text = b"one two\tthree  four" * 50
    pieces = list(word_pieces(text, 10))
    assert b"".join(pieces) == text and len(pieces) > 50
    assert [w for p in pieces for w in p.split()] == text.split()
    assert list(word_pieces(b"")) == [] and list(word_pieces(b"x" * 50, 10)) == [b"x" * 50]
