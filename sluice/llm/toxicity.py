"""Toxic passages by maximum-scoring segment search.

Words get log-odds of standing in toxic against other documents, smoothed by a Dirichlet prior. One
linear scan of a text then finds all its maximal segments, in which toxic words outweigh the words
between them. How high such segments score by chance is learnt from clean documents as an
extreme-value tail, which turns a document's segments into one calibrated probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_root

_WORDS = re.compile(r"[^\W\d_]+")
# Words that were never seen are judged by their first letters.
STEM_LETTERS = 4
# Log-odds from which a word counts, and the cost of each word between two such.
LEAST_ODDS, GAP_COST = 1.5, 0.02
# Strength of the prior: shares of all counts that go by a word's overall frequency, and a flat count.
PRIOR_SHARE, PRIOR_COUNT = 0.01, 1.0
# Passages are reported if fewer than this many are expected by chance in a clean text as long.
SIGNIFICANT = 0.05


@dataclass
class ToxicityModel:
    odds: dict[str, float]  # words, and stems with a trailing *; 0 for harmless words with a toxic stem
    prior: float            # share of toxic documents
    decay: float            # of the chance tail: expected passages fall by e per 1/decay of score
    density: float          # passages at LEAST_ODDS or more per word of clean text

    def expected(self, score: float, n_words: int) -> float:
        """Passages of at least this score that a clean text of ``n_words`` has by chance."""
        return math.exp(-self.surprise(score, n_words))

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the logarithm of ``expected``."""
        return self.decay * (score - LEAST_ODDS) - math.log(max(n_words, 1) * self.density)

    def probability(self, passages: list[tuple[int, int, float]], n_words: int) -> float:
        """Probability that a text with these passages is toxic."""
        logs = [self.surprise(score, n_words) for _, _, score in passages]
        weight = sum(x for x in logs if x > 0) or max(logs, default=-50.0)
        chance = -math.expm1(-math.exp(-max(weight, -50.0)))
        # The least odds for "by chance" that a probability as small as this leaves open.
        factor = -math.e * chance * math.log(chance) if 0 < chance < 1 / math.e else min(chance, 1.0) + 1 - 1 / math.e
        return self.prior / (self.prior + (1 - self.prior) * factor) if factor else 1.0


def find_passages(words: list[str], odds: dict[str, float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: (first word, word after the last, score), from left to right."""
    # Of each segment so far: first and end word, the running total before and after it, and the
    # last segment left of it that starts from a lower total. Such links keep the scan linear.
    found: list[tuple[int, int, float, float, int]] = []
    gained = 0.0
    for i, word in enumerate(words):
        score = odds.get(word)
        if score is None:
            score = odds.get(word[:STEM_LETTERS] + "*", 0.0)
        if score <= 0:
            continue
        start, low = i, gained - GAP_COST * i
        gained += score + GAP_COST
        high = gained - GAP_COST * (i + 1)
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, low = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, i + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _words_in_place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its label and the two words before it, once for each batch."""
    for batch in batches:
        seen: set[tuple[str, int, str]] = set()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = _words(text)
            seen.update(zip(words, [label] * len(words), map(" ".join, zip(["", "", *words], ["", *words]))))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([word for word, _, _ in seen], pa.string()),
            "label": pa.array([label for _, label, _ in seen], pa.int32()),
            "before": pa.array([before for _, _, before in seen], pa.string())})


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from ``text`` and ``label`` (1 for toxic). Half of the texts calibrate the other half.

    Words count by the number of different word pairs before them, so that copies of one document
    weigh no more than the document itself. Without rows, or with one label only, every text gets the prior.
    """
    work_root(labelled.sparkSession)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    stem = F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("*"))
    placed = (labelled.where(half == 0).mapInArrow(_words_in_place, "word string, label int, before string")
              .select(F.explode(F.array("word", stem)).alias("word"), "label", F.xxhash64("before").alias("before"))
              .groupBy("word", "label").agg(F.count_distinct("before").alias("places")))
    counts = placed.groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("places")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("places")).otherwise(0)).alias("clean")).checkpoint()
    all_toxic, all_clean = (x or 0.0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean")) + PRIOR_COUNT
    # Both sides by the same amount of text, or the smaller one would look richer in rare words.
    score = F.log((F.col("toxic") / max(all_toxic / max(all_clean, 1.0), 1.0) + prior)
                  / (F.col("clean") * min(all_toxic / max(all_clean, 1.0), 1.0) + prior))
    scored = counts.select("word", stem.alias("stem"), score.alias("score"))
    telling = scored.where(F.col("score") >= LEAST_ODDS)
    # Words that were counted and found harmless must not be judged by a toxic stem.
    stems = telling.where(F.endswith("word", F.lit("*"))).select(F.col("word").alias("stem"))
    harmless = (scored.where((F.col("score") < LEAST_ODDS) & ~F.endswith("word", F.lit("*")))
                .join(stems, "stem", "left_semi"))
    # No more words than the bounded sample of labelled texts has.
    odds = {row.word: 0.0 for row in harmless.collect()} | {row.word: row.score for row in telling.collect()}
    model = ToxicityModel(odds, 0.0, 1.0, 1.0)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(words), [s for *_, s in find_passages(words, model.odds)])
                    for words in map(_words, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "words": pa.array([n for n, _ in rows], pa.int64()),
                "passages": pa.array([len(s) for _, s in rows], pa.int64()),
                "excess": pa.array([sum(s) - LEAST_ODDS * len(s) for _, s in rows], pa.float64())})

    clean = (labelled.where((half == 1) & (F.col("label") == 0))
             .mapInArrow(measure, "words long, passages long, excess double")
             .agg(F.sum("words"), F.sum("passages"), F.sum("excess")).first())
    n_words, passages, excess = (float(x or 0) for x in clean)
    shares = labelled.agg(F.sum("label"), F.count("*")).first()
    model.prior = ((shares[0] or 0) + 1) / (shares[1] + 10)
    model.decay, model.density = (passages + 1) / (excess + 1), (passages + 1) / (n_words + 1000)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and the significant ``passages`` of each text.

    A passage has ``start`` and ``end`` in words and the number ``expected`` by chance. NULL and empty
    texts have none and get the lowest score. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("expected", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for value in batch.column(1):
                words = _words(value.as_py())
                found = find_passages(words, model.odds)
                scores.append(model.probability(found, len(words)))
                rated = [(start, end, model.expected(score, len(words))) for start, end, score in found]
                passages.append([dict(zip(("start", "end", "expected"), p)) for p in rated if p[2] < SIGNIFICANT])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                names=["doc_id", "score", "passages"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, score double, "
                                 "passages array<struct<start:int,end:int,expected:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with all their columns, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            clean = []
            for value in batch.column(batch.schema.get_field_index(text)):
                words = _words(value.as_py() or "")
                clean.append(model.probability(find_passages(words, model.odds), len(words)) < least)
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
