"""Find toxic documents and the sentences that make them so, from document labels alone.

Multiple-instance learning: a document is a bag of sentences and is toxic if any of them
is. Each sentence has a probability from its words, and noisy-or combines them into the
document's. The labels of documents train the sentence model.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored
from dropsignal.workers import ship_package

# Labelled documents used for fitting, chosen by label and a hash of their id.
MAX_LABELLED = 20_000
# Words that the model can know, those with the strongest evidence first.
MAX_WORDS = 2_000
# A word is considered if it is in so many times more of the different sentences of toxic
# documents than of others, and chance alone would hardly give any word such a difference.
MIN_LIFT = 4.0

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence weights by word, the sentence bias, and the chance that a document is
    labelled toxic though none of its sentences is."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentence_scores(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, probability) of every sentence with a word that the model knows."""
        found, start = [], 0
        text = text or ""
        if self.weights.keys().isdisjoint(_WORD.findall(text.lower())):
            return found
        for end in [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]:
            known = self.weights.keys() & set(_WORD.findall(text[start:end].lower()))
            if known:
                logit = self.bias + sum(self.weights[w] for w in sorted(known))
                found.append((start, end, 1 / (1 + float(np.exp(-logit)))))
            start = end
        return found

    def combined(self, sentences: list[tuple[int, int, float]]) -> float:
        """The probability of a document with these sentences. Without any, only the leak is left."""
        clean = 1 - self.leak
        for _, _, p in sentences:
            clean *= 1 - p
        return 1 - clean

    def score(self, text: str | None) -> float:
        """The document's probability. Empty and null texts have only the leak."""
        return self.combined(self.sentence_scores(text))


def _fit(
    bags: list[list[list[int]]], labels: np.ndarray, counts: np.ndarray, words: list[str], rounds: int = 400
) -> ToxicityModel:
    """Gradient descent on the noisy-or likelihood of the document labels. Each document
    stands for ``counts`` documents."""
    doc_of = np.array([d for d, bag in enumerate(bags) for _ in bag], dtype=np.int64)
    sentences = [s for bag in bags for s in bag]
    sentence_of = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    word_of = np.array([w for s in sentences for w in s], dtype=np.int64)
    n, total = len(labels), counts.sum()
    params = np.concatenate([np.zeros(len(words)), [-1.0, -3.0]])  # weights, bias, leak's logit
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        weights, bias, leak = params[:-2], params[-2], 1 / (1 + np.exp(-params[-1]))
        logits = bias + np.bincount(sentence_of, weights[word_of], len(sentences))
        p = 1 / (1 + np.exp(-logits))
        log_clean = np.log1p(-leak) + np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), n)
        toxic = np.maximum(-np.expm1(log_clean), 1e-9)
        # d(-log likelihood)/d(log_clean): 1 - y / P(toxic), its sign turned.
        outer = (labels / toxic - 1) * counts
        at_sentence = -outer[doc_of] * p
        gradient = np.concatenate([
            np.bincount(word_of, at_sentence[sentence_of], len(words)) + 0.1 * weights,
            [at_sentence.sum() + 0.1 * bias, -(outer * leak).sum()],
        ]) / total
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    leak = float(1 / (1 + np.exp(-params[-1])))
    return ToxicityModel(dict(zip(words, map(float, params[:-2]), strict=True)), float(params[-2]), leak)


def _sentences(text: Column) -> Column:
    """Distinct words of each sentence, as an array of arrays."""
    parts = F.split(F.lower(text), r"[.!?\n]+")
    return F.filter(F.transform(parts, lambda s: F.array_distinct(F.regexp_extract_all(s, F.lit(r"([\p{L}\p{N}_]+)")))),
                    lambda s: F.size(s) > 0)


def _shares(clean: int, toxic: int, most: int) -> tuple[int, int]:
    """How many clean and toxic documents to use, ``most`` together: half of each, and more
    of one where the other has fewer."""
    used = min(toxic, max(most // 2, most - clean))
    return min(clean, most - used), used


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio (G squared) of a word's counts in toxic and clean sentences
    against equal rates in both. It also holds for small counts."""
    share = (toxic + clean) / F.lit(float(all_toxic + all_clean))

    def part(seen: Column, total: int, rate: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (rate * F.lit(float(total))))).otherwise(0.0)

    return 2 * (
        part(toxic, all_toxic, share) + part(F.lit(all_toxic) - toxic, all_toxic, 1 - share)
        + part(clean, all_clean, share) + part(F.lit(all_clean) - clean, all_clean, 1 - share)
    )


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their ids;
    rows with a null id or label are not. Toxic ones have up to half of the places, and more
    if there are too few others, so rare toxic examples are all used; the fit weights both
    kinds back to their true numbers. A document with several labels is toxic if any
    says so. Words are counted by different sentences, so copies of one document do not
    make its words look telling. Without toxic examples the model knows no words and
    scores every document alike.
    """
    spark = docs.sparkSession
    marked = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sizes = {x.toxic: x.n for x in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    places = _shares(clean, toxic, max_labelled)

    def some(label: int) -> DataFrame:
        return marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(places[label])

    chosen = some(0).unionAll(some(1))
    # At most max_labelled ids are broadcast.
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", _sentences(F.coalesce("text", F.lit(""))).alias("sentences")),
        "toxicity",
    )
    # A sentence belongs to the first toxic document that has it, so copies count as one.
    home = F.min(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("home")
    each = sample.select("doc_id", "toxic", F.explode("sentences").alias("s")).groupBy("s").agg(F.max("toxic").alias("toxic"), home)
    total = each.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    seen = stored(
        each.select("toxic", "home", F.explode("s").alias("word")).groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"),
             F.min("home").alias("first"), F.max("home").alias("last")),
        "toxicity",
    )
    lift = (F.col("toxic") / F.lit(max(total.toxic, 1))) / ((F.col("clean") + 1) / F.lit(max(total.n - total.toxic, 1)))
    evidence = _evidence(F.col("toxic"), F.col("clean"), total.toxic, total.n - total.toxic)
    # By chance, about one word of n has more evidence than 2 log n. The words of a single
    # document may be its topic.
    telling = (
        seen.where((lift >= MIN_LIFT) & (evidence > 2 * math.log(max(seen.count(), 1))) & (F.col("first") != F.col("last")))
        .orderBy(F.desc(evidence), "word").limit(MAX_WORDS)
    )
    words = sorted(x.word for x in telling.collect())
    known = F.array(*map(F.lit, words)) if words else F.lit(None).cast("array<string>")
    kept = F.filter(F.transform("sentences", lambda s: F.array_intersect(s, known)), lambda s: F.size(s) > 0)
    rows = sample.select("toxic", (kept if words else F.array().cast("array<array<string>>")).alias("bag")).collect()
    number = {w: i for i, w in enumerate(words)}
    # The rows come in no fixed order; sorting them makes equal runs add up alike.
    bags = sorted(([[number[w] for w in s] for s in x.bag], x.toxic) for x in rows)
    if not bags or not words:
        return ToxicityModel({}, 0.0, toxic / (clean + toxic) if bags else 0.0)
    labelled = np.array([y for _, y in bags], dtype=float)
    counts = np.where(labelled == 1, toxic / max(places[1], 1), clean / max(places[0], 1))
    return _fit([b for b, _ in bags], labelled, counts, words)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic, 0 to 1."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return run(text)


def explained_toxicity(text: Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """A struct of the ``score`` as :func:`toxicity` gives it, and the ``sentences`` at or above
    ``threshold``: an array of character offsets ``start`` and ``end`` and the sentence's ``score``.

    Null and empty texts have no sentences. Whole texts are read, however long.
    """
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.sentence_scores(t.as_py()) for t in texts]
        scores = pa.array(map(model.combined, found), pa.float64())
        toxic = [[dict(zip(("start", "end", "score"), s, strict=True)) for s in doc if s[2] >= threshold] for doc in found]
        return pa.StructArray.from_arrays([scores, pa.array(toxic, places)], ["score", "sentences"])

    return run(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that training never sees. A null id counts
    as an empty one and is held out."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds)) == 0


def train_beside_held_out(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has seen no label of a held-out document."""
    ship_package(docs.sparkSession)
    return train(docs, labels.where(~held_out(F.col("doc_id"))))
