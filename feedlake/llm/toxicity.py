"""Toxicity scores from class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary documents, give each word a
likelihood. All counts are numbers of documents, and both models are smoothed
alike: what a class' count deviates from the word's count in both classes is
discounted, the more the rarer the word, and the mass taken goes back to these
shared counts. In the same way the word's stem decides what is expected of the
word, so a new form of a known expression is judged by its relatives.

A document's two log-likelihoods are compared over all of its words, and the
difference is normalised by its length. No word needs to reach any bound: the
discount follows from the counts, so that it suits small and large tables with
few or many toxic documents. The threshold is fitted on labelled documents
that the counts leave out.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import Memo, map_batches, utf8
from feedlake.llm.bitmap import BITS, hash_bitmap
from feedlake.workspace import materialize

# Labelled documents that the models are fitted on, at most (about; drawn by a hash of the id).
MAX_LABELLED = 2_000_000
STEM = 5
# Words added to a document's length, so that very short texts are not judged by a single word alone.
EXTRA_LENGTH = 50
# What deviations from the shared counts are discounted by: documents, and standard errors of the count.
DISCOUNT, ERRORS = 0.5, 2.5
# Documents with a word come in clusters (copies, one author's texts), so counts vary more than independent draws:
# the correlation between two of them.
CLUSTERING = 0.03
# How fast scores rise around the threshold.
STEEPNESS = 5.0
_MARKS = b".,!?:;|()\"'*#$%&"
# Words that one task counts before it passes the counts on.
_HELD_WORDS = 50_000


def _word(raw: bytes) -> str:
    return raw.decode().lower().strip(_MARKS.decode())


def fold(doc_id):
    """Five folds by id; fold 0 is held out from everything that is fitted."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def _counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``word``, and the numbers of ordinary and toxic documents with the word.

    Words of all documents are there, also those that no labelled one has.
    Stems of labelled documents are counted likewise, once per document; they
    end in "*", as no word does.
    """
    spark = docs.sparkSession
    rows = labels.where("fold > 1").toPandas().sort_values("doc_id")
    known = spark.sparkContext.broadcast((rows["doc_id"].to_numpy(np.int64), (rows["toxic"] > 0).to_numpy(np.int8)))

    def count(batches):
        ids, toxic = known.value
        words, held = Memo(_word), [{}, {}, {}]  # of ordinary, toxic and unlabelled documents

        def flush():
            for kind, found in enumerate(held):
                if found:
                    n, none = list(found.values()), [0] * len(found)
                    yield {"word": list(found), "ordinary": n if kind == 0 else none, "toxic": n if kind == 1 else none}
                    found.clear()

        for batch in batches:
            wanted = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            at = np.minimum(np.searchsorted(ids, wanted), max(0, len(ids) - 1))
            kinds = np.where(ids[at] == wanted, toxic[at], 2) if len(ids) else np.full(len(wanted), 2)
            for kind, text in zip(kinds.tolist(), batch.column("text").to_pylist()):
                found = held[kind]
                if kind == 2:
                    found.update(dict.fromkeys(map(words.__getitem__, set(text.split())), 1))
                else:
                    distinct = set(map(words.__getitem__, set(text.split())))
                    for word in distinct | {word[:STEM] + "*" for word in distinct if word}:
                        found[word] = found.get(word, 0) + 1
                if len(found) > _HELD_WORDS:
                    yield from flush()
        yield from flush()

    return (
        map_batches(docs.select("doc_id", "text"), "word string, ordinary bigint, toxic bigint", count).where("word != ''")
        .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )


def _toxic_share(toxic, both, expected):
    """The share of toxic among ``both`` documents, smoothed towards the expected share."""
    deviation = toxic - both * expected
    discount = DISCOUNT + ERRORS * F.sqrt(both * expected * (1 - expected) * (1 + CLUSTERING * both))
    kept = F.when(F.abs(deviation) > discount, deviation * (1 - F.pow(discount / deviation, 2))).otherwise(0.0)
    return (both * expected + kept + expected) / (both + 1)


def _word_ratios(counts: DataFrame) -> DataFrame:
    """``word`` and ``ratio``, the logarithm of how much likelier it is in toxic documents, where that is not 0.

    The ratio is in millionths, a whole number, so that sums do not depend on
    their order.
    """
    is_stem = F.endswith("word", F.lit("*"))
    words, both = counts.where(~is_stem), F.col("ordinary") + F.col("toxic")
    sizes = words.agg(F.sum("toxic").alias("toxic"), F.sum(both).alias("both")).first()
    share = ((sizes["toxic"] or 0) + 1) / ((sizes["both"] or 0) + 2)
    stems = counts.where(is_stem).select(
        F.expr("left(word, length(word) - 1)").alias("stem"), _toxic_share(F.col("toxic"), both, F.lit(share)).alias("of_stem"))
    own = _toxic_share(F.col("toxic"), both, F.coalesce("of_stem", F.lit(share)))
    # By Bayes' rule the likelihoods' ratio follows from the shares.
    ratio = words.withColumn("stem", F.substring("word", 1, STEM)).join(stems, "stem", "left").withColumn("share", own).select(
        "word", F.round(F.log(F.col("share") / (1 - F.col("share")) * ((1 - share) / share)) * 1_000_000).cast("bigint").alias("ratio"))
    return ratio.where("ratio != 0")


def _evidence(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """For each row of ``texts`` a number, its length in words, and how often it has each word that may be in ``ratios``."""
    bitmap = texts.sparkSession.sparkContext.broadcast(hash_bitmap(ratios.select(F.xxhash64("word").alias("hash")), "hash"))

    def read(batches):
        bits, row = bitmap.value, TaskContext.get().partitionId() << 40

        def candidate(raw):
            word = _word(raw)
            at = xxhash.xxh64_intdigest(word.encode(), 42) >> (64 - BITS)  # as Spark's xxhash64
            return word if bits[at >> 3] >> (at & 7) & 1 else None

        known = Memo(candidate)
        for batch in batches:
            lengths, words = [], []
            for text in batch.column("text").to_pylist():
                found = text.split()
                lengths.append(len(found))
                words.append(list(Counter(filter(None, map(known.__getitem__, found))).items()))
            yield {"row": range(row, row + len(batch)), "doc_id": batch.column("doc_id"), "key": batch.column("key"), "n_words": lengths, "words": words}
            row += len(batch)

    return map_batches(texts, "row bigint, doc_id bigint, key bigint, n_words bigint, words map<string,bigint>", read)


def _threshold(rows: list) -> float:
    """The score that separates toxic from ordinary documents with the fewest errors.

    ``rows`` has (score, ordinary documents, toxic documents) in ascending
    order of scores. Between equally good scores it lies nearer to the ordinary
    documents, since rare insults score less than the common ones fitted on.
    """
    if not any(r[2] for r in rows) or not any(r[1] for r in rows):
        return 1.0  # nothing to fit on: about two insults in a short text
    scores, ordinary, toxic = (np.array(c, float) for c in zip(*rows))
    errors = np.cumsum(toxic) + (ordinary.sum() - np.cumsum(ordinary))
    best = np.flatnonzero(errors == errors.min())
    low = scores[best[0]]
    high = scores[best[-1] + 1] if best[-1] + 1 < len(scores) else scores[-1] + 1
    return float(low + (high - low) / 4)


def score_toxicity(docs: DataFrame, labels: DataFrame, work_dir: str, key: str = "doc_id") -> DataFrame:
    """A toxicity score between 0 and 1 for every document.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1). Only labels outside fold 0 are used; a
    document that is labelled twice counts as toxic if any label says so, and
    null labels are ignored. Texts are the only input of a score. Null texts
    count as empty; repeated rows are scored alike; an empty table gives no
    rows; without labels of both kinds all documents get the same score, below
    0.5. ``work_dir``
    is a new folder that all executors share.

    Columns: doc_id, held_out, score, predicted (1 if score >= 0.5), and
    ``key`` if it names another column of integers than the default.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(key).cast("bigint").alias("key"), utf8("text"))
    fitted = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")).withColumn("fold", fold(F.col("doc_id"))).where("fold > 0")
    share = min(1.0, MAX_LABELLED / max(1, fitted.count()))
    fitted = materialize(fitted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), f"{work_dir}/labels")
    counts = materialize(_counts(texts, fitted), f"{work_dir}/counts")
    ratios = materialize(_word_ratios(counts), f"{work_dir}/word-ratios")
    evidence = materialize(_evidence(texts, ratios), f"{work_dir}/evidence")
    sums = evidence.select("row", F.explode("words").alias("word", "n")).join(ratios, "word").groupBy("row").agg(F.sum(F.col("n") * F.col("ratio")).alias("total"))
    ratio = F.coalesce("total", F.lit(0)) / 1_000_000 / F.sqrt(F.col("n_words") + EXTRA_LENGTH)
    scored = materialize(evidence.drop("words").join(sums, "row", "left").select("doc_id", "key", ratio.alias("ratio")), f"{work_dir}/ratios")
    kinds = (
        scored.join(fitted.where("fold = 1"), "doc_id").groupBy(F.round("ratio", 3).alias("ratio"))
        .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") > 0).alias("toxic")).orderBy("ratio")
    )  # scores have three decimals here, so there are some thousand rows at most
    threshold = _threshold([tuple(r) for r in kinds.collect()])
    result = 1 / (1 + F.exp(STEEPNESS * (threshold - F.col("ratio"))))
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), result.alias("score"), (result >= 0.5).cast("int").alias("predicted"),
        *[F.col("key").alias(key)] * (key != "doc_id"))
