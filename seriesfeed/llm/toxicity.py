"""Severity of toxic language by cumulative-link ordinal regression on the words and word stems of a text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.llm.samples import labelled_sample
from seriesfeed.llm.words import split_words, text_slices, word_hashes
from seriesfeed.session import shared_dir


class SeverityModel(NamedTuple):
    """Weights of the words that matter, by hash in ascending order, and the ascending thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(words: pa.Array) -> np.ndarray:
    """Two hashes of each word, without case and outer punctuation: of itself, and of its first five letters."""
    plain = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    plain = pc.if_else(pc.equal(plain, ""), words, plain)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, 5), "~", "")
    return np.stack([word_hashes(plain), word_hashes(stems)], axis=1)


def _entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words and stems of each text, as hashes in ascending order, and how often it uses each."""
    words = split_words(texts)
    hashes = _features(words.distinct)
    for start, stop in zip(words.starts, words.starts[1:]):
        yield np.unique(hashes[words.index[start:stop]], return_counts=True)


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs, and what its uses count for."""
    for _, texts in text_slices(batches):
        found = list(_entries(texts))
        hashes, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        uses = np.bincount(place, _uses(np.concatenate([x for _, x in found])), len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(place, minlength=len(hashes))), pa.array(uses)], ["word", "texts", "uses"])


def severity_grades(toxic: np.ndarray, doc: np.ndarray, word: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from plain labels: 0 is not toxic; the others tell how much abuse a toxic text holds.

    A word or stem is abusive if its share of toxic texts is five times its share of the others. Up to
    two uses are grade 1, up to six grade 2, more grade 3."""
    share = lambda kind: np.bincount(word[toxic[doc] == kind], minlength=word.max(initial=0) + 1) / max(1, (toxic == kind).sum())
    abusive = share(1) > np.maximum(5 * share(0), 3 / max(1, toxic.sum()))
    uses = np.bincount(doc, count * abusive[word], len(toxic))
    return np.where(toxic == 1, 1 + (uses > 2) + (uses > 6), 0)


def train(grades: np.ndarray, doc: np.ndarray, word: np.ndarray, count: np.ndarray, hashes: np.ndarray, penalty: float = 0.006, rounds: int = 200) -> SeverityModel:
    """Maximum likelihood of P(grade <= k) = sigmoid(threshold_k - weights . uses), one weight vector for all k.

    `doc`, `word` and `count` are the entries of the sparse matrix of counts. A first fit with an L1
    penalty finds the words that matter in many texts; a second one, nearly free, weighs them."""
    weights, _ = _fit(grades, doc, word, _uses(count), len(hashes), penalty, rounds)
    kept = np.flatnonzero(weights > 0)
    entry = np.isin(word, kept)
    weights, thresholds = _fit(grades, doc[entry], np.searchsorted(kept, word[entry]), _uses(count[entry]), len(kept), 1e-5, 8 * rounds)
    order = np.argsort(hashes[kept])
    return SeverityModel(hashes[kept][order], weights[order], thresholds)


def _uses(count: np.ndarray) -> np.ndarray:
    """What so many uses of a word count for in one text."""
    return np.log2(1.0 + count)


def _fit(grades: np.ndarray, doc: np.ndarray, word: np.ndarray, value: np.ndarray, size: int, penalty: float, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by accelerated proximal gradient steps, on values scaled to equal spread."""
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    spread = np.sqrt(np.bincount(word, value**2, size) / max(1, n)) + 1e-9
    value = value / spread[word]
    vector, steepest = np.ones(size), 1.0
    for _ in range(20):  # the largest eigenvalue bounds the step
        vector = np.bincount(word, value * np.bincount(doc, value * vector[word], n)[doc], size) / max(1, n)
        steepest = np.linalg.norm(vector) or 1.0
        vector /= steepest
    step = 1.8 / steepest
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / max(1, n), 1e-3, 1 - 1e-3)
    thresholds = np.log(shares / (1 - shares)) + 0.1 * np.arange(top)
    weights, ahead, pace = np.zeros(size), np.zeros(size), 1.0
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    rows, apart = np.arange(n), 0.1 * np.arange(top)  # thresholds never meet
    for _ in range(rounds):
        score = np.bincount(doc, value * ahead[word], n)
        upto = np.column_stack([np.zeros(n), sigmoid(thresholds - score[:, None]), np.ones(n)])
        below, at = upto[rows, grades], upto[rows, grades + 1]
        pull = (1 - at - below) / max(1, n)
        moved = ahead - step * np.bincount(word, value * pull[doc], size)
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - step * penalty / spread)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
        slope = upto * (1 - upto) / np.maximum(at - below, 1e-6)[:, None]
        rise = [(slope[grades == k, k + 1].sum() - slope[grades == k + 1, k + 1].sum()) / max(1, n) for k in range(top)]
        bend = (upto * (1 - upto))[:, 1:-1].mean(axis=0) + 1e-3
        thresholds = np.maximum.accumulate(thresholds + np.clip(0.5 * np.array(rise) / bend, -0.2, 0.2) - apart) + apart
    return weights / spread, thresholds


def fit_severity(documents: DataFrame, labels: DataFrame, max_rows: int = 15_000, penalty: float = 0.006) -> SeverityModel:
    """Learn from at most about max_rows labelled documents; `labels` has `doc_id` and `toxic` (0 or 1).

    A word whose mean use is below the penalty can't get a weight, so Spark leaves it out before the
    driver sees any; words in fewer than three or more than half of the documents are left out too.
    Without labels, no text is toxic."""
    spark = documents.sparkSession
    shared_dir(spark)
    sample = labelled_sample(documents, labels, "toxic", max_rows).dropDuplicates(["doc_id"]).checkpoint()
    known = sample.agg(F.count("*"), F.sum("label")).first()
    if not known[1]:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([30.0]))
    common = sample.select("doc_id", "text").mapInArrow(_word_uses, "word long, texts long, uses double").groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
    common = common.where((F.col("uses") > penalty * known[0]) & F.col("texts").between(3, max(3, known[0] // 2))).select("word").toArrow()
    hashes = np.sort(common.column("word").to_numpy().view(np.uint64))
    if not len(hashes):
        return SeverityModel(hashes, np.zeros(0), np.array([30.0]))
    shared = spark.sparkContext.broadcast(hashes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for rows, texts in text_slices(batches):
            found = []
            for own, count in _entries(texts):
                place = np.minimum(np.searchsorted(words, own), len(words) - 1)
                kept = words[place] == own
                found.append((place[kept].astype("<u4").tobytes(), np.minimum(count[kept], 65535).astype("<u2").tobytes()))
            yield pa.RecordBatch.from_arrays([rows.column("label").cast(pa.int8()), *[pa.array(x, pa.binary()) for x in zip(*found)]], ["toxic", "words", "counts"])

    rows = sample.select("label", "text").mapInArrow(encode, "toxic byte, words binary, counts binary").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    words, counts = (np.frombuffer(b"".join(rows.column(x).to_pylist()), kind) for x, kind in (("words", "<u4"), ("counts", "<u2")))
    doc = np.repeat(np.arange(len(toxic), dtype=np.int32), np.array([len(x) // 4 for x in rows.column("words").to_pylist()]))
    del rows
    return train(severity_grades(toxic, doc, words, counts), doc, words, counts, hashes, penalty)


def grade_toxicity(documents: DataFrame, model: SeverityModel, least: float = 0.5) -> DataFrame:
    """`doc_id`, `severity`, `grade` and `toxic` of every whole text.

    `severity` is the expected grade, `grade` the likeliest (the lower, if equally likely), and `toxic`
    tells whether the severity reaches `least`. NULL counts as empty; an empty text has no toxic word."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, thresholds = shared.value
        for rows, texts in text_slices(batches):
            words = split_words(texts)
            score = np.zeros(len(texts))
            if len(known):
                hashes = _features(words.distinct)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                matters = known[place] == hashes
                hit = np.flatnonzero(matters.any(axis=1)[words.index])
                doc = np.searchsorted(words.starts, hit, side="right") - 1
                entries = (doc[:, None] * len(known) + place[words.index[hit]])[matters[words.index[hit]]]
                entry, count = np.unique(entries, return_counts=True)
                score = np.bincount(entry // len(known), weights[entry % len(known)] * _uses(count), len(texts))
            above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
            odds = -np.diff(np.column_stack([np.ones(len(score)), above, np.zeros(len(score))]), axis=1)
            severity = above.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(severity), pa.array(odds.argmax(axis=1).astype(np.int32)), pa.array(severity >= least)],
                ["doc_id", "severity", "grade", "toxic"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, severity double, grade int, toxic boolean")
