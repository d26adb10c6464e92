"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.llm.samples import classes_sample
from seriesfeed.llm.words import character_ngrams, segment_sums, split_words, text_slices

BITS = 15
NGRAMS = (1, 2, 3)
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """`log_shares[g, l]` is the log-probability of n-gram bucket g in language l."""

    languages: list[str]
    log_shares: np.ndarray
    log_priors: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, one row for each n-gram bucket that a task has met."""
    totals: dict[str, np.ndarray] = {}
    for rows, texts in text_slices(batches):
        words = split_words(pc.utf8_lower(texts))
        owners, buckets = character_ngrams(words.distinct, NGRAMS, BITS)
        names = np.array(rows.column("label").to_pylist(), object)
        owner_names = np.repeat(names, np.diff(words.starts))
        for name in set(names):
            uses = np.bincount(words.index[owner_names == name], minlength=len(words.distinct))
            totals[name] = totals.get(name, 0) + np.bincount(buckets, uses[owners], 1 << BITS)
    for name, counts in totals.items():
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(met), pa.string()), pa.array(met), pa.array(counts[met])], ["language", "bucket", "uses"])


def fit_languages(documents: DataFrame, max_rows: int = 5000) -> LanguageModel:
    """Count n-grams in at most about max_rows training documents of each language in `lang`.

    The driver gets one number for each language and n-gram bucket, however large the corpus."""
    sample = classes_sample(documents, "lang", max_rows)
    rows = sample.mapInArrow(_counts, "language string, bucket long, uses double").groupBy("language", "bucket").agg(F.sum("uses").alias("uses")).toArrow()
    languages = sorted(set(rows.column("language").to_pylist()))
    uses = np.full((1 << BITS, len(languages)), 0.1)
    place = pc.index_in(rows.column("language"), pa.array(languages, pa.string())).to_numpy()
    uses[rows.column("bucket").to_numpy(), place] += rows.column("uses").to_numpy()
    return LanguageModel(languages, np.log(uses / uses.sum(axis=0)), np.full(len(languages), -np.log(max(1, len(languages)))))


def detect_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (the prediction's probability) of every whole text.

    A text that is NULL or has no letter is `und` with score 0, as is every text if no language was
    learnt. Equally likely languages: the first by name. Repeated rows are predicted each."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for rows, texts in text_slices(batches):
            words = split_words(pc.utf8_lower(texts))
            owners, buckets = character_ngrams(words.distinct, NGRAMS, BITS)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                likely = np.column_stack([np.bincount(owners, x[buckets], len(words.distinct)) for x in shared.value.log_shares.T])
                total = segment_sums(likely[words.index], words.starts) + shared.value.log_priors
                spoken = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                best = np.where(spoken, total.argmax(axis=1), best)
                score = np.where(spoken, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(detect, f"doc_id {kind}, lang_pred string, score double")
