"""Bounded samples of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of a hash by which a share of the rows is drawn: far more than any table has rows.
_STEPS = 1 << 52


def _step(doc_id: Column) -> Column:
    """The step of a row: the last 20 bits of its hash, then the 32 before them."""
    found = F.xxhash64(doc_id)
    return F.pmod(found, F.lit(1 << 20)) * F.lit(1 << 32) + F.pmod(F.shiftright(found, 20), F.lit(1 << 32))


def drawn(doc_id: Column, wanted: int, rows: int) -> Column:
    """Whether a row belongs to a sample of about `wanted` of so many `rows`, whatever their number."""
    return _step(doc_id) < F.lit(_STEPS * wanted // max(wanted, rows, 1))


def in_training_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document may be learnt from; fold 0 of the folds by crc32 of its id is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """`doc_id`, `text` and `label` of about max_rows labelled training documents, or of all, if fewer.

    The sample is drawn by a hash of the id, so it doesn't depend on partitioning. Held-out documents
    and NULL labels are left out."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(
        F.col("label").isNotNull() & in_training_fold(F.col("doc_id"))
    )
    rows = known.count()
    if rows > max_rows:
        known = known.where(drawn(F.col("doc_id"), max_rows, rows))
    # The sample is bounded by max_rows, so the documents needn't be shuffled to meet it.
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def classes_sample(documents: DataFrame, label: str, max_rows: int) -> DataFrame:
    """`doc_id`, `text` and `label` of about max_rows training documents of each class, or of all, if fewer."""
    known = documents.select("doc_id", "text", F.col(label).alias("label")).where(
        F.col("label").isNotNull() & in_training_fold(F.col("doc_id"))
    )
    sizes = known.groupBy("label").count().collect()
    if not sizes:
        return known
    steps = F.create_map(*[F.lit(x) for row in sizes for x in (row[0], _STEPS * max_rows // max(max_rows, row[1]))])
    return known.where(_step(F.col("doc_id")) < F.element_at(steps, F.col("label")))


def any_sample(documents: DataFrame, max_rows: int) -> DataFrame:
    """`doc_id` and `text` of about max_rows documents, drawn by a hash of the id; all, if fewer."""
    rows = documents.count()
    own = documents.select("doc_id", "text")
    return own.where(drawn(F.col("doc_id"), max_rows, rows)) if rows > max_rows else own
