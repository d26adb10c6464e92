"""Licence notices in texts: a trained classifier of short passages, confirmed against known wordings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seriesfeed.llm.samples import any_sample
from seriesfeed.llm.words import split_words, text_slices

#: Usual wordings of the notices of each licence family; * is any word that stands in no wording, such as
#: another licence's name, and needs the whole wording around it. "unknown" are notices of licences outside the other families.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
        "Licensed under the GNU Lesser General Public License",
    ],
    "BSD": [
        "Released under the BSD License",
        "Licensed under the 3-Clause BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0",
    ],
    "reserved": [
        "All rights reserved",
        "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher",
    ],
    "unknown": [
        "Licensed under the * License",
        "Released under the * License",
        "This project is licensed under the terms of the * License",
        "Licensed under the * Public License",
        "Distributed under the * License",
        "Distributed under the * Software License",
        "This program and the accompanying materials are made available under the terms of the",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This is free and unencumbered software released into the public domain",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages",
    ],
}
#: Sentences that share words with notices but are none.
OTHER_USES = [
    "He lost his driving license on the way to work",
    "The free version of the program was released under the old name",
    "You may obtain a copy of the report at the front desk",
    "The terms of the general agreement are subject to the law of the land",
    "She asked for permission to use the source of the river in this work",
    "The public library is free and open to any person under the age of ten",
    "All students have the right to a copy of the file",
    "The restaurant is licensed under the old law",
    "Doctors are licensed under the national act of that year",
    "The song was released under the new label",
    "Food was distributed under the watch of soldiers",
]
#: Longer paragraphs are looked at in stretches of so many words, each of which overlaps the next by half.
STRETCH = 64
#: Word pairs of a wording that start at most so many words apart stand at one place.
APART = 3


class LicenceModel(NamedTuple):
    """`weights` has a row for each n-gram of `words` in `grams`, and one for the bias; the first column is "no licence".

    The first of `words` is empty and stands for all others.
    `wordings` has the family of each known wording, its two-word sequences in order, and whether all are needed."""

    words: list[str]
    grams: np.ndarray
    weights: np.ndarray
    wordings: list[tuple[int, np.ndarray, bool]]


class _Grams(NamedTuple):
    """Known n-grams by word position, the first word of each line, and the stretches [start, stop) of each paragraph."""

    place: np.ndarray
    gram: np.ndarray
    lines: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), string.punctuation)


def _gram_ids(known: np.ndarray, size: int) -> np.ndarray:
    """Keys of one-word and two-word sequences; known: word numbers from 1, 0 for others."""
    return np.concatenate([known, np.where((known[:-1] > 0) & (known[1:] > 0), known[:-1] * (size + 1) + known[1:], 0)])


def find_grams(lines: pa.Array, text: np.ndarray, vocabulary: pa.Array, grams: np.ndarray) -> _Grams:
    """The known n-grams of lines, of which `text` names the text; a two-word sequence lies where its first word does.

    Lines of a text without a blank one between them are a paragraph, and two-word sequences run on over their ends."""
    words = split_words(lines)
    filled = np.flatnonzero(np.diff(words.starts))
    first = np.ones(len(filled), bool)
    first[1:] = (np.diff(filled) > 1) | (np.diff(text[filled]) > 0)
    bounds = np.append(words.starts[filled[first]], words.starts[-1])
    number = pc.index_in(_plain(words.distinct), vocabulary).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    known = number[words.index]
    keys = _gram_ids(known, len(vocabulary))
    keys[: len(known)][known == 1] = 0  # other words count only next to known ones
    keys[len(known) :][bounds[1:-1] - 1] = 0  # no pair spans two paragraphs
    hit = np.flatnonzero(keys)
    gram = np.minimum(np.searchsorted(grams, keys[hit]), len(grams) - 1)
    found = grams[gram] == keys[hit]
    place, gram = hit[found] % max(1, len(known)), gram[found]
    order = np.argsort(place, kind="stable")
    half = STRETCH // 2
    sizes = np.diff(bounds)
    count = np.maximum(1, -(-(sizes - half) // half))
    paragraph = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(paragraph)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[:-1][paragraph] + nth * half
    return _Grams(place[order], gram[order], words.starts, start, np.minimum(start + STRETCH, bounds[1:][paragraph]))


def _stretches(found: _Grams) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(found.place, found.start), np.searchsorted(found.place, found.stop)


def _places(place: np.ndarray, pair: np.ndarray, wording: list[int], least: float) -> Iterator[tuple[int, int, float]]:
    """Where a wording stands among the words of a stretch: first word, end, and the share of its pairs.

    place and pair: the stretch's two-word sequences that are in the wording. A place goes on as long as
    they follow each other closely and in the wording's order. Pairs elsewhere in the stretch count too,
    unless they belong to a fuller place: "the Apache License or the MIT License" shares its beginning.
    If all pairs are needed (least is 1), they must be at one place."""
    runs: list[tuple[int, int, set[int]]] = []
    reached = 0
    for at, own in zip(place.tolist(), pair.tolist()):
        later = [k for k, x in enumerate(wording) if x == own and k > reached] if runs and at + 2 - runs[-1][1] <= APART else []
        if later:
            runs[-1] = (runs[-1][0], at + 2, runs[-1][2] | {own})
        else:
            runs.append((at, at + 2, {own}))
        reached = later[0] if later else wording.index(own)
    runs.sort(key=lambda x: -len(x[2]))
    for i, (start, stop, _) in enumerate(runs):
        share = len(set().union(*(x for _, _, x in runs[i : i + 1 if least == 1 else None]))) / len(set(wording))
        if share < least:
            return
        yield start, stop, share


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lines of the texts, and the text and the number in it of each."""
    lists = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_licences(documents: DataFrame, max_rows: int = 400, variants: int = 30, rounds: int = 400) -> LicenceModel:
    """Multinomial logistic regression on the n-grams of known wordings.

    Each wording is learnt with words left out at random. "No licence" is learnt from passages of
    about max_rows documents, unless they resemble a wording. A fifth of the examples sets the
    temperature that calibrates the probabilities."""
    random = np.random.default_rng(5)
    texts = [(1 + k, x) for k, found in enumerate(TEMPLATES.values()) for x in found]
    split = lambda x: _plain(pa.array(x.split())).to_pylist()
    words = sorted({w for _, x in texts for w in split(x)})
    vocabulary = pa.array(words)
    keys = [_gram_ids(pc.index_in(pa.array(split(x)), vocabulary).to_numpy() + 1, len(words)) for _, x in texts]
    grams = np.unique(np.concatenate(keys))
    wordings = [(family, np.searchsorted(grams, k[len(k) // 2 + 1 :]), "*" in x) for (family, x), k in zip(texts, keys)]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in text_slices(batches):
            found = find_grams(*_lines(own)[:2], vocabulary, grams)
            yield pa.RecordBatch.from_arrays([pa.array([found.gram[a:b] for a, b in zip(*_stretches(found))], pa.list_(pa.int64()))], ["grams"])

    rows = any_sample(documents, max_rows).mapInArrow(passages, "grams array<long>").toArrow().column("grams").to_pylist()
    near = lambda own: any(np.isin(np.unique(x), own).mean() >= (1 if whole else 0.5) for _, x, whole in wordings)
    examples = [(0, x) for x in (rows[i] for i in random.permutation(len(rows))[:4000]) if not near(x)]
    examples += [(0, [])] * 20
    for family, text in [*texts, *((0, x) for x in OTHER_USES)]:
        own = np.array(text.split())
        kept = [np.ones(len(own), bool), *(random.random((variants, len(own))) > 0.1)]
        found = find_grams(pa.array([" ".join(own[k]) for k in kept]), np.arange(len(kept)), vocabulary, grams)
        examples += [(family, found.gram[a:b]) for a, b in zip(*_stretches(found))]
    matrix = np.zeros((len(examples), len(grams) + 1), np.float32)
    matrix[:, -1] = 1
    for i, (_, own) in enumerate(examples):
        np.add.at(matrix[i], own, 1)
    matrix[:, :-1] = np.minimum(matrix[:, :-1], 3)
    family = np.array([x for x, _ in examples])
    target = np.eye(len(TEMPLATES) + 1, dtype=np.float32)[family]
    checked = random.random(len(examples)) < 0.2
    weights = np.zeros((matrix.shape[1], target.shape[1]), np.float32)
    own, aim = matrix[~checked], target[~checked]
    balance = (1 / np.maximum(1, aim.sum(axis=0)))[family[~checked]][:, None] / target.shape[1]
    squares = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        slope = own.T @ ((_softmax(own @ weights) - aim) * balance) + 1e-5 * weights
        squares += slope**2
        weights -= 0.2 * slope / np.sqrt(squares)
    loss = lambda t: -np.log(_softmax(t * (matrix[checked] @ weights))[np.arange(checked.sum()), family[checked]] + 1e-9).mean()
    return LicenceModel(words, grams, weights * min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0), key=loss), wordings)


def scan_licences(documents: DataFrame, model: LicenceModel, least: float = 0.5, likeness: float = 0.6) -> DataFrame:
    """The licence notices of every whole text, one row for each line where one starts and licence family.

    Notices may run over several lines, up to a blank one. Each place where a known wording stands is
    classified by itself, so a line that names several licences has a row for each. Notices of licences
    outside the known families have the family "unknown". `line` counts from 0. `probability` is the classifier's, at least `least`;
    `similarity` is the share of two-word sequences of the closest wording that the passage holds, at least
    `likeness`. NULL and empty texts have no notice; repeated rows are scanned each."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, weights, wordings = shared.value
        vocabulary, names = pa.array(words), ["", *TEMPLATES]
        for rows, texts in text_slices(batches):
            lines, text, number = _lines(texts)
            found = find_grams(lines, text, vocabulary, grams)
            pairs = found.gram >= len(words)  # the words themselves come first
            pair_place, pair = found.place[pairs], found.gram[pairs]
            notices = []
            for family, wording, whole in wordings:
                needed = 1 if whole else likeness
                held = np.zeros(len(grams), bool)
                held[wording] = True
                own = held[pair]
                place, gram = pair_place[own], pair[own]
                begin, end = np.searchsorted(place, found.start), np.searchsorted(place, found.stop - 1)
                near = np.flatnonzero(end - begin >= needed * held.sum())
                kinds = np.zeros(len(near), np.int64)
                for x in np.flatnonzero(held) if len(near) else ():
                    kinds += np.diff(np.searchsorted(place[gram == x], [found.start[near], found.stop[near] - 1]), axis=0)[0] > 0
                for i in near[kinds >= needed * held.sum()]:
                    for start, stop, like in _places(place[begin[i] : end[i]], gram[begin[i] : end[i]], wording.tolist(), needed):
                        a, b = np.searchsorted(found.place, [start, stop])
                        inside = found.gram[a:b][~pairs[a:b] | (found.place[a:b] < stop - 1)]
                        chance = float(_softmax(weights[inside].sum(axis=0, keepdims=True) + weights[-1])[0, family])
                        if chance >= least:
                            notices.append((family, start, stop, chance, like))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            before = (0, 0, 0)
            for family, start, stop, chance, like in sorted(notices):
                # Places that share words are one notice, which starts where the first does.
                before = (family, before[1], max(stop, before[2])) if family == before[0] and start < before[2] else (family, start, stop)
                line = int(np.searchsorted(found.lines, before[1], side="right")) - 1
                best[line, family] = max(best.get((line, family), (0.0, 0.0)), (chance, like))
            place = np.array([x for x, _ in best], np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text[place])), pa.array(number[place]), pa.array([names[k] for _, k in best], pa.string()), pa.array([x for x, _ in best.values()], pa.float64()), pa.array([x for _, x in best.values()], pa.float64())],
                ["doc_id", "line", "family", "probability", "similarity"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, line long, family string, probability double, similarity double")
