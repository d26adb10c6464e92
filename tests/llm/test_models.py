import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesfeed.llm.language import detect_languages, fit_languages
from seriesfeed.llm.licences import fit_licences, scan_licences
from seriesfeed.llm.quality_classifier import fit_quality, keep_good, score_quality
from seriesfeed.llm.quality_rules import fit_rules, judge_documents, keep_passing
from seriesfeed.llm.samples import in_training_fold
from seriesfeed.llm.toxicity import fit_severity, grade_toxicity
from tests.conftest import data_root


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(data_root(), "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def held_out(rows):
    return rows.where(~in_training_fold(F.col("doc_id")))


def test_quality_on_held_out_documents(corpus):
    documents, labels = corpus
    found = held_out(score_quality(documents, fit_quality(documents, labels)).join(labels, "doc_id")).toPandas()
    assert ((found.score >= 0.3) == (found.quality == 1)).mean() > 0.97


def test_languages_on_held_out_documents(corpus):
    documents, _ = corpus
    found = held_out(detect_languages(documents, fit_languages(documents)).join(documents.select("doc_id", "lang"), "doc_id")).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98


def test_toxicity_on_held_out_documents(corpus):
    documents, labels = corpus
    found = held_out(grade_toxicity(documents, fit_severity(documents, labels)).join(labels.select("doc_id", F.col("toxic").alias("true")), "doc_id")).toPandas()
    assert (found.toxic == (found.true == 1)).mean() > 0.97
    assert found.severity.between(0, 3).all()


def test_licences_are_found_in_their_lines(spark, corpus):
    documents, _ = corpus
    model = fit_licences(documents)
    # Made-up texts for this test.
    rows = spark.createDataFrame(
        [(1, "Some words first.\nReleased under the MIT License."), (2, "His driving license was lost on the way to work."), (3, "Licensed under the Apache License, Version 2.0")],
        "doc_id long, text string",
    )
    assert {(x.doc_id, x.line, x.family) for x in scan_licences(rows, model).collect()} == {(1, 1, "MIT"), (3, 0, "Apache")}


def test_every_licence_of_a_line_is_found(spark, corpus):
    # Made-up notices for this test.
    texts = {
        "Licensed under the MIT License or the Apache License, Version 2.0": {"MIT", "Apache"},
        "Licensed under the Apache License, Version 2.0 or the MIT License": {"MIT", "Apache"},
        "All rights reserved. Licensed under the Mozilla Public License 2.0 or the GNU General Public License, version 3": {"reserved", "MPL", "GPL"},
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(x.doc_id, x.line, x.family) for x in scan_licences(rows, fit_licences(corpus[0])).collect()}
    assert found == {(i, 0, family) for i, families in enumerate(texts.values()) for family in families}


def test_wrapped_licence_notices_are_found(spark, corpus):
    # Made-up texts around usual notices, for this test.
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    far = "Some other words stand here.\n" * 12
    texts = [f"A small tool.\n\n{bsd}", f"{far}{gpl}\n \n{far}{bsd}", "All rights\n\nreserved", "All rights reserved.\nAll rights reserved.", "All rights", "reserved"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = sorted((x.doc_id, x.line, x.family) for x in scan_licences(rows, fit_licences(corpus[0])).collect())
    assert found == [(0, 2, "BSD"), (1, 12, "GPL"), (1, 29, "BSD"), (3, 0, "reserved"), (3, 1, "reserved")]


def test_unfamiliar_licences_are_reported_as_unknown(spark, corpus):
    # Made-up notices and sentences for this test.
    texts = {
        "Licensed under the Eclipse Public License 2.0": {"unknown"},
        "Released under the Walrus License.": {"unknown"},
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": {"unknown"},
        "This is free and unencumbered software released into the public domain.": {"unknown"},
        "Licensed under the Mozilla Public License 2.0": {"MPL"},
        "Licensed under the 2-Clause BSD License": {"BSD"},
        "The bar is licensed under the local rules of the town.": set(),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(x.doc_id, x.family) for x in scan_licences(rows, fit_licences(corpus[0])).collect()}
    assert found == {(i, family) for i, families in enumerate(texts.values()) for family in families}


def test_rules_agree_with_labels(corpus):
    documents, labels = corpus
    found = judge_documents(documents, fit_rules(documents, labels)).where("NOT base_failed").join(labels, "doc_id").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.97


def test_statistics_match_a_plain_count(odd):
    import re
    from collections import Counter

    found = {(x.doc_id, x.n_words): x for x in judge_documents(odd, []).collect()}
    for doc_id, text in {(x.doc_id, x.text) for x in odd.collect()}:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        uses = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if uses[x] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        own = found[doc_id, len(words)]
        assert own.word_chars == sum(map(len, words))
        assert own.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert own.n_dup_lines == len(lines) - len(set(lines))
        assert own.n_repeat_words == len(repeated)


def test_odd_rows_and_missing_labels(odd, none, no_labels):
    for documents in (odd, none):
        rows = documents.count()
        quality, severity = fit_quality(documents, no_labels), fit_severity(documents, no_labels)
        scores = score_quality(documents, quality).toPandas()
        assert len(scores) == rows and np.isfinite(scores.score).all()
        assert keep_good(documents, quality).columns == documents.columns
        assert not grade_toxicity(documents, severity).where("toxic").count()
        assert detect_languages(documents, fit_languages(documents)).where("lang_pred = 'und'").count() == rows
        assert scan_licences(documents, fit_licences(documents)).count() == 0
        assert fit_rules(documents, no_labels) == []
        assert keep_passing(documents, []).columns == documents.columns
    assert {x.doc_id for x in keep_passing(odd, []).collect()} == {10, 11}
