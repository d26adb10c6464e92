"""Document quality from supervised subword embeddings: averaged word and n-gram vectors, softmax output."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesfeed.llm.samples import labelled_sample
from seriesfeed.llm.words import Words, character_ngrams, gather_segments, segment_sums, split_words, text_slices, word_hashes

BITS = 16
NGRAMS = (3, 4)
#: Feature of a word that repeats the word before it; the hashed features lie below.
REPEATED = 1 << BITS


class QualityModel(NamedTuple):
    """`evidence` is what each feature adds to the log-odds of good quality, times its share in the text."""

    evidence: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The features of each distinct word, one word after another, and where each word's begin."""
    owners, buckets = character_ngrams(words.distinct, NGRAMS, BITS)
    whole = (word_hashes(words.distinct) >> np.uint64(64 - BITS)).astype(np.int64)
    owners = np.concatenate([np.arange(len(words.distinct)), owners])
    order = np.argsort(owners, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words.distinct)))])
    return np.concatenate([whole, buckets])[order], starts


def _repeats(words: Words) -> np.ndarray:
    """Per document, the words that repeat the one before them."""
    same = np.zeros(len(words.index))
    same[1:] = words.index[1:] == words.index[:-1]
    same[words.starts[:-1][words.starts[:-1] < len(same)]] = 0
    return segment_sums(same, words.starts)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        words = split_words(texts)
        features, starts = _features(words)
        found = []
        for doc, repeats in enumerate(_repeats(words)):
            own, _ = gather_segments(features, starts, words.index[words.starts[doc] : words.starts[doc + 1]])
            bucket, count = np.unique(own, return_counts=True)
            if repeats:
                bucket, count = np.append(bucket, REPEATED), np.append(count, repeats)
            found.append((bucket.astype(np.int32), count.astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [rows.column("label").cast(pa.int32()), pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))],
            ["label", "features", "counts"],
        )


def train(labels: np.ndarray, features: list[np.ndarray], counts: list[np.ndarray], size: int = 16, epochs: int = 6, rate: float = 0.15) -> QualityModel:
    """Stochastic gradient descent over documents that are averages of their features' vectors.

    A feature that no document has is left at zero, so that unknown words say nothing."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / size, 1 / size, (REPEATED + 1, size))
    output, bias = np.zeros((2, size)), np.zeros(2)
    seen = np.zeros(REPEATED + 1, bool)
    known = [i for i in range(len(labels)) if len(features[i])]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(known):
            own, share = features[i], counts[i] / counts[i].sum()
            seen[own] = True
            mean = share @ vectors[own]
            odds = np.exp(output @ mean + bias - (output @ mean + bias).max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            pull = error @ output
            output -= step * np.outer(error, mean)
            bias -= step * error * 0.1
            vectors[own] -= step * np.outer(share / (share @ share), pull)
    vectors[~seen] = 0
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 4000) -> QualityModel:
    """Learn from at most about max_rows labelled documents; without any, every text scores 0.5.

    `labels` has `doc_id` and `quality` (1: good, 0: not). Whole texts are turned into feature counts
    on the executors; the driver gets those of the sample only."""
    rows = labelled_sample(documents, labels, "quality", max_rows).mapInArrow(_examples, "label int, features array<int>, counts array<float>").toArrow()
    column = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    return train(rows.column("label").to_numpy(), column("features"), column("counts"))


def quality_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability of good quality of each text."""
    words = split_words(texts)
    owners, buckets = character_ngrams(words.distinct, NGRAMS, BITS)
    whole = (word_hashes(words.distinct) >> np.uint64(64 - BITS)).astype(np.int64)
    known = len(words.distinct)
    each = np.column_stack([model.evidence[whole] + np.bincount(owners, model.evidence[buckets], known), 1 + np.bincount(owners, minlength=known)])
    total = segment_sums(each[words.index], words.starts)
    repeats = _repeats(words)
    shares = (total[:, 0] + repeats * model.evidence[REPEATED]) / np.maximum(1, total[:, 1] + repeats)
    return 1 / (1 + np.exp(-(shares + model.bias)))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: better) of every whole text; NULL counts as empty.

    An empty text gets the score that the labels' balance gives by itself. Repeated rows are scored
    each; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(quality_scores(texts, shared.value))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose text scores `least` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(quality_scores(texts, shared.value) >= least))

    return documents.mapInArrow(keep, documents.schema)
