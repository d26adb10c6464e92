"""Phrases of two and three words that occur together more often than their parts would suggest.

The corpus is a weighted de Bruijn graph: nodes are pairs of neighbouring words, and each run of three
words is an edge from its first pair to its second. Only these longest runs are counted in the texts,
each word's position once. The flow out of a node, plus the pieces of text that end there, is the
count of the pair; summed over the pairs that a word begins, it is the count of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesfeed.llm.words import text_slices
from seriesfeed.session import shared_dir

_SEPARATORS = r"[.,;:!?\n-\r]"
_MILLION = 10**6


def _fold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers; the left ones are numbered anew if the product would pass 63 bits."""
    size = int(right.max(initial=0)) + 1
    if (int(left.max(initial=0)) + 1) * size >= 1 << 63:
        left = np.unique(left, return_inverse=True)[1]
    return left * size + right


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each word on, the run of up to three words within its piece: `node` holds the first two, `next` the third.

    The empty node counts all words."""
    names = ["lang", "node", "next", "n"]
    for rows, texts in text_slices(batches):
        marked = pc.replace_substring_regex(pc.ascii_lower(texts), _SEPARATORS, " \n ")
        lists = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise(marked, "\n", " "), "\t", " "), " ")
        coded = lists.flatten().dictionary_encode()
        doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
        word, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        blank, stop = (pc.index(distinct, pa.scalar(x, distinct.type)).as_py() for x in ("", "\n"))
        word, doc = word[word != blank], doc[word != blank]
        second = np.append(word[1:], stop)
        third = np.where(second == stop, stop, np.append(second[1:], stop))
        real = word != stop
        word, second, third, doc = word[real], second[real], third[real], doc[real]
        langs = rows.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[doc].astype(np.int64)
        _, first, count = np.unique(_fold(_fold(_fold(lang, word), second), third), return_index=True, return_counts=True)
        take = lambda ids: distinct.take(pa.array(np.where(ids == stop, -1, ids)[first], mask=(ids == stop)[first]))
        node = pc.binary_join_element_wise(take(word), take(second), " ", null_handling="skip")
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[first])), node, take(third), pa.array(count)], names)
        used, total = np.unique(lang, return_counts=True)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(used)), pa.array([""] * len(used), pa.string()), pa.nulls(len(used), pa.string()), pa.array(total)], names)


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """`lang`, `phrase` and `a` of every run of up to three words that occurs `least` times or more within pieces.

    The empty phrase counts all words."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    # Dealt by node once: both the edges and the flow through each node are summed where they arrive.
    runs = texts.mapInArrow(_edges, "lang string, node string, next string, n long").repartition("lang", "node")
    edges = runs.groupBy("lang", "node", "next").agg(F.sum("n").alias("a")).where(F.when(F.col("a") >= least, F.col("next")).isNotNull())
    along, ends = F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.sum(F.when(F.col("next").isNull(), F.col("n")))
    nodes = runs.groupBy("lang", "node").agg((F.coalesce(along, F.lit(0)) + F.coalesce(ends, F.lit(0))).alias("a"))
    word = F.substring_index("node", " ", 1)
    phrases = F.when((F.col("a") >= least) & F.col("node").contains(" "), F.array(word, "node")).otherwise(F.array(word))
    shorter = nodes.select("lang", F.explode(phrases).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    shorter = shorter.where((F.col("a") >= least) | (F.col("phrase") == ""))
    return edges.select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), "a").unionByName(shorter)


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1,000,000 a² / (left * right)), in whole numbers of up to 38 digits."""
    return F.expr(f"(CAST({_MILLION} AS DECIMAL(7,0)) * (CAST({a} AS DECIMAL(15,0)) * {a})) DIV (CAST({left} AS DECIMAL(15,0)) * {right})")


def mine_phrases(documents: DataFrame, least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The `top` phrases of two or three words of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts are taken without regard to the case of A to Z and cut into pieces at punctuation and line
    breaks. A phrase that occurs a times (`least` or more) scores a million times a² / (l * r), where l and
    r count its two parts; of the two cuts of three words, the lower score holds, of equal ones the
    first. `n` counts the language's words. A pair is left out if one longer phrase holds `share` percent
    of its occurrences: a node through which one path runs is part of that path. Equal scores are
    ordered by a, then by phrase. NULL texts count as empty, NULL languages as `und`; repeated rows count each."""
    shared_dir(documents.sparkSession)
    counts = count_phrases(documents, least).checkpoint()
    words = F.split("phrase", " ")
    first, last, start = words[0], F.element_at(words, -1), F.concat_ws(" ", words[0], words[1])
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    long = counts.where("phrase LIKE '% %'")
    around = long.where(F.size(words) > 2).select("lang", F.explode(F.array(start, rest)).alias("phrase"), "a")
    scored = long.join(around.groupBy("lang", "phrase").agg(F.max("a").alias("longest")), ["lang", "phrase"], "left")
    scored = scored.where(100 * F.coalesce("longest", F.lit(0)) < share * F.col("a")).drop("longest")
    for name, part in {"first": first, "rest": rest, "start": start, "last": last}.items():
        count = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias(f"n_{name}"))
        scored = scored.withColumn("part", part).join(count, ["lang", "part"]).drop("part")
    cut = lambda k, left, right: F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    kept = scored.withColumn("cut", F.least(cut(1, "n_first", "n_rest"), F.when(F.size(words) > 2, cut(2, "n_start", "n_last"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
