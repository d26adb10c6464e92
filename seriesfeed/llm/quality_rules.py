"""Quality rules: text statistics in Spark expressions, and decision lists learnt on them.

A decision list is grown by sequential covering: each rule is a conjunction of thresholds that
singles out bad documents; what it covers is set aside before the next one is learnt. The list becomes
one conditional Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesfeed.llm.samples import labelled_sample

_SPACE = r"[ \t-\r]+"
#: Words of a window; windows that come twice in a text are repetition.
WINDOW = 5

#: What a rule may put a threshold on, from a row of `text_statistics`.
MEASURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "words": "double(n_words)",
}


class Condition(NamedTuple):
    """`measure` is at least `threshold`, or at most, if not `above`."""

    measure: str
    above: bool
    threshold: float


Rule = list[Condition]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five which comes twice or more in the text."""

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0),
            lambda total, x: total + x,
        )

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["window"] == F.get(ordered, i - 1)["window"]) | (x["window"] == F.get(ordered, i + 1)["window"]))
        return F.sort_array(F.transform(twice, lambda x: x["place"]))

    def among(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(ordered, places), covered))

    def windows(hashes: Column) -> Column:
        every = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + step) for step in range(1, WINDOW)]))
        return F.slice(every, 1, F.size(hashes) - (WINDOW - 1))

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(hashes, windows), among))


def text_statistics(text: Column) -> Column:
    """A struct of counts of a whole text, as long numbers; NULL counts as empty.

    `n_words`; `word_chars`, the characters in words; `n_symbols`; `n_dup_lines`, lines with a word that
    equal an earlier line; `n_repeat_words`."""
    whole = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(
                F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]")),
                lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            ).alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return _let(F.array_remove(F.split(whole, _SPACE), ""), of_words)


def base_failed() -> Column:
    """Whether a row of statistics breaks a fixed rule: under ten words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _covers(values: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for measure, above, threshold in rule:
        covered &= values[measure] >= threshold if above else values[measure] <= threshold
    return covered


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: Rule = []
    covered = np.ones(len(bad), bool)
    while len(rule) < longest and (covered & ~bad).any():
        before = np.log2(max(1, (covered & bad).sum()) / covered.sum())
        best, gain = None, 1e-9
        for measure, own in values.items():
            for threshold in np.unique(np.quantile(own[covered], np.linspace(0, 1, 41))):
                for above in (True, False):
                    hit = covered & (own >= threshold if above else own <= threshold)
                    if (right := (hit & bad).sum()) and (found := right * (np.log2(right / hit.sum()) - before)) > gain:
                        best, gain = Condition(measure, above, float(threshold)), found
        if best is None:
            break
        rule.append(best)
        covered &= _covers(values, [best])
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 12, longest: int = 4, precision: float = 0.8) -> list[Rule]:
    """Rules that single out bad documents, in order.

    Each rule is grown on two thirds of what is left; on the other third, last conditions are dropped as
    long as that makes it no worse. Learning ends with the first rule that is right too seldom."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    third = np.arange(len(bad)) % 3 == 0
    while len(rules) < most and (left & bad).sum() >= 3:
        grown = left & ~third
        rule = _grow({k: v[grown] for k, v in values.items()}, bad[grown], longest)

        def worth(own: Rule) -> float:
            hit = _covers(values, own) & left & third
            return (2 * (hit & bad).sum() - hit.sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(values, rule) & left
        if not rule or (hit & bad).sum() < precision * hit.sum() or not hit.any():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> list[Rule]:
    """Learn from at most about max_rows labelled documents that pass the fixed rules.

    `labels` has `doc_id` and `quality` (1: good, 0: not). Without labels there are no rules."""
    sample = labelled_sample(documents, labels, "quality", max_rows).select("label", text_statistics(F.col("text")).alias("found"))
    measured = sample.select("label", "found.*").select("label", base_failed().alias("failed"), *[F.expr(x).alias(k) for k, x in MEASURES.items()])
    # A filter in Spark would move below the join with the labels and measure every document.
    rows = [x for x in measured.collect() if not x["failed"]]
    if not rows:
        return []
    return learn_rules({k: np.array([x[k] for x in rows]) for k in MEASURES}, np.array([x["label"] == 0 for x in rows]))


def passes(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression on a row of statistics: the first rule that holds rejects."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        holds = F.lit(True)
        for measure, above, threshold in rule:
            value = F.expr(MEASURES[measure])
            holds &= value >= threshold if above else value <= threshold
        verdict = verdict.when(holds, False)
    return verdict.otherwise(True)


def judge_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """`doc_id`, the statistics, `base_failed` and `kept` of every document; repeated rows are judged each."""
    found = documents.select("doc_id", text_statistics(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumns({"base_failed": base_failed(), "kept": passes(rules)})


def keep_passing(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents, with all their columns, that pass the fixed and the learnt rules."""
    found = documents.select(F.struct("*").alias("document"), text_statistics(F.col("text")).alias("found"))
    return found.select("document", "found.*").where(passes(rules)).select("document.*")
