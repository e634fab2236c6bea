import math
import random
import zlib

import pytest

from feedlake.llm.decontaminate import find_leaks
from feedlake.llm.toxicity import _word_ratios, score_toxicity

DOC = "doc_id bigint, text string, score string, item_id string"


def _sentence(rng, n=40):
    return " ".join("".join(rng.choice(["ta", "ro", "mi", "ke", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rng = random.Random(6)
    insults = ["zorgle" + end for end in ("", "s", "d", "rin", "mat", "xy")]  # made-up words that stand for insults
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        words = _sentence(rng, rng.choice([5, 40, 900])).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults).upper() + "!"
        rows.append((i, " ".join(words), "s", "i"))
        labels.append((i, int(toxic)))
    rows += [(None, "ta zorgles", "s", "i"), (9001, None, "s", "i"), (9002, "", "s", "i"), (9003, "brand new zorglequa", "s", "i"), (9003, "brand new zorglequa", "s", "i")]
    labels += [(0, 1), (None, 1), (7, None)]
    docs, marks = spark.createDataFrame(rows, DOC), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = score_toxicity(docs, marks, str(tmp_path / "a")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    known = {r.doc_id: r for r in got}
    held = [r for r in got if r.held_out and r.doc_id < 1500]
    assert {r.doc_id for r in held} == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == (r.doc_id % 6 == 0) for r in held)
    assert known[9001].predicted == known[9002].predicted == 0 and known[9003].predicted == 1 and known[None].predicted == 1
    # Scores do not depend on held-out labels.
    other = marks.selectExpr("doc_id", "IF(crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0, 1 - toxic, toxic) AS toxic")
    again = score_toxicity(docs, other, str(tmp_path / "b")).collect()
    assert sorted((str(r.doc_id), r.score) for r in again) == sorted((str(r.doc_id), r.score) for r in got)


def _rare_insult(spark):
    """Labelled documents of which four, all toxic, have "quabbit", and an unlabelled one with that word (both insults are made up)."""
    rng = random.Random(4)
    rows = [(i, _sentence(rng) + " zorgle" * (i % 6 == 0), "s", "i") for i in range(600)]
    rare = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 > 1][:4]
    rows += [(i, _sentence(rng) + " quabbit", "s", "i") for i in rare] + [(2000, "ta ro quabbit", "s", "i"), (2001, "ta ro", "s", "i")]
    return spark.createDataFrame(rows, DOC), spark.createDataFrame([(i, int(i % 6 == 0 or i >= 1000)) for i in [*range(600), *rare]], "doc_id bigint, toxic int")


@pytest.mark.parametrize("share, syllables", [(0.02, 4), (0.1, 1), (0.2, 9), (0.5, 4)])
def test_any_share_of_toxic_documents_and_of_rare_words(spark, tmp_path, share, syllables):
    """Longer random words are rarer: from a few hundred different ones to nearly all unique."""
    rng = random.Random(syllables)
    word = lambda: "".join(rng.choice("aeioubdgklmnprst") for _ in range(syllables + 1))
    toxic = {i for i in range(1500) if rng.random() < share}
    rows = [(i, " ".join([word() for _ in range(30)] + ["zorgle"] * (i in toxic) + [word() for _ in range(30)]), "s", "i") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(1500)], "doc_id bigint, toxic int")
    got = score_toxicity(spark.createDataFrame(rows, DOC), labels, str(tmp_path / "a")).collect()
    assert {r.doc_id for r in got if r.predicted} == toxic


def test_word_ratios_equal_their_definition(spark):
    counts = {"good": (90, 3), "bad": (1, 30), "bads": (0, 2), "new": (0, 0), "rare": (1, 0), "b*": (0, 0), "good*": (90, 3), "bad*": (1, 30), "bads*": (0, 2), "rare*": (1, 0)}

    def share(toxic, both, expected):
        deviation, discount = toxic - both * expected, 0.5 + 2.5 * (both * expected * (1 - expected) * (1 + 0.03 * both)) ** 0.5
        kept = deviation * (1 - (discount / deviation) ** 2) if abs(deviation) > discount else 0
        return (both * expected + kept + expected) / (both + 1)

    overall, expected = 36 / 129, {}
    for word, (ordinary, toxic) in counts.items():
        if not word.endswith("*"):
            of_stem = share(counts[word + "*"][1], sum(counts[word + "*"]), overall) if word + "*" in counts else overall
            own = share(toxic, ordinary + toxic, of_stem)
            expected[word] = math.log(own / (1 - own) * (1 - overall) / overall)
    table = spark.createDataFrame([(w, *c) for w, c in counts.items()], "word string, ordinary bigint, toxic bigint")
    got = {r.word: r.ratio / 1e6 for r in _word_ratios(table).collect()}
    assert got == pytest.approx({w: r for w, r in expected.items() if abs(r) > 5e-7}, abs=1e-6)
    assert got["bad"] > 1 > 0 > got["good"] and "new" not in got


def test_an_insult_of_few_documents_counts(spark, tmp_path):
    got = {r.doc_id: r.predicted for r in score_toxicity(*_rare_insult(spark), str(tmp_path / "a")).collect()}
    assert got[2000] == 1 and got[2001] == 0


def test_the_vocabulary_is_not_collected(spark, tmp_path, monkeypatch):
    kind, collected = type(spark.range(0)), []
    to_pandas = kind.toPandas
    monkeypatch.setattr(kind, "toPandas", lambda df: collected.extend(df.columns) or to_pandas(df))
    score_toxicity(*_rare_insult(spark), str(tmp_path / "a"))
    assert not {"word", "stem"} & set(collected)


def test_scores_without_documents_or_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", "s", "i")], DOC)
    marks = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.predicted for r in score_toxicity(docs, marks, str(tmp_path / "a")).collect()] == [0]
    assert score_toxicity(docs.limit(0), marks, str(tmp_path / "b")).count() == 0


ITEMS = [
    (1, "A train leaves Paris at 9 and travels 120 km in 2 hours. How fast does it travel, and when has it gone 240 km in total?"),
    (2, "Every morning the old keeper counts seven lamps along the wall before the gate opens again."),
    (3, "Quick brown foxes jump lazily over"), (4, "too short"), (5, None), (6, ""),
]
FILL = "Nothing to see here, only plain words that go on for a while without any meaning at all. "


def _leaks(spark, folder, texts, items=ITEMS):
    docs = spark.createDataFrame([(i, t, "s", "i") for i, t in texts], DOC).repartition(3)
    items = spark.createDataFrame([(*r, "d") for r in items], "item_id bigint, text string, doc_id string")
    return {(r.doc_id, r.item_id): r for r in find_leaks(docs, items, folder).collect()}


def test_leaks_with_changed_values_are_found(spark, scratch):
    train = ITEMS[0][1]
    texts = [
        (10, FILL + train + " " + FILL), (11, FILL + train.replace("120", "80").replace("240", "500").replace("Paris", "Oslo").upper().lower() + FILL),
        (12, train.replace("120", "80").replace("240", "160").replace("9", "7").replace("2 hours", "3 hours")),
        (13, train.replace("9", "5").replace("120", "5")),  # two values became one
        (14, FILL * 3), (15, None), (16, ""), (17, "counts seven lamps along the wall"), (18, "well, quick BROWN foxes (jump) lazily over it"),
        (19, " ".join(ITEMS[1][1].split()[:14])), (20, " ".join(ITEMS[1][1].split()[:9])), (21, "word " * 200_000 + ITEMS[1][1]), (22, "too short"),
        (10, FILL + train + " " + FILL), (None, ITEMS[1][1]), (23, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"),
        (24, train + " " + FILL + train.replace("120", "9").replace("240", "7")),  # quoted twice, with values that contradict each other
        (25, "he always says Quick brown foxes jump lazily over"),
    ]
    got = _leaks(spark, scratch, texts)
    assert set(got) == {(10, 1), (11, 1), (12, 1), (13, 1), (18, 3), (19, 2), (21, 2), (22, 4), (None, 2), (24, 1), (25, 3)}
    assert not got[10, 1].changed and got[12, 1].changed and got[10, 1].share == 1 and not got[24, 1].changed


def test_copies_of_mostly_placeholders_and_of_few_words_are_found(spark, scratch):
    items = [(1, "Sort 9, 4, 7, 12, 3, 8, 15, 6 in ascending order"), (2, "Which Famous River Flows Through The Old Town Of Vienna Today?"), (3, "What is 17+25?")]
    texts = [(i, FILL + text + " " + FILL) for i, text in items] + [(4, FILL + "Sort 1, 2, 5, 11, 0, 3, 16, 7 by size. What is 17+26?")]
    got = _leaks(spark, scratch, texts, items)
    assert set(got) == {(1, 1), (2, 2), (3, 3)} and all(r.share == 1 and not r.changed for r in got.values())


def test_values_that_changed_in_one_place_or_became_equal_are_found(spark, scratch):
    items = [(1, "Tom has 5 apples and his sister carries 5 pears home to their mother"), (2, "Add 120 plums to 9 pears and tell how many there are")]
    texts = [(1, items[0][1].replace("5 pears", "7 pears")), (2, items[1][1].replace("120", "5").replace("9", "5"))]
    got = _leaks(spark, scratch, texts, items)
    assert set(got) == {(1, 1), (2, 2)} and all(r.changed for r in got.values())


def test_copies_in_other_case_are_found(spark, scratch):
    item = "Warum trägt der Müller seinen Sack zur Mühle, wenn der Bauer das Korn im Dorf auf dem Markt verkauft?"
    got = _leaks(spark, scratch, [(1, item.lower()), (2, item.upper()), (3, item.title())], [(1, item)])
    assert set(got) == {(1, 1), (2, 1), (3, 1)} and not any(r.changed for r in got.values())


def test_no_documents_or_items(spark, tmp_path):
    assert _leaks(spark, str(tmp_path / "a"), []) == {}
    docs = spark.createDataFrame([(1, FILL, "s", "i")], DOC)
    assert find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string"), str(tmp_path / "b")).count() == 0
