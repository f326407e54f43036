"""Licence notices in documents, by Dice coefficient over word bigrams.

Every line of a text, and every run of lines between blank ones, is a passage and
is compared with the licence templates; so is every run of words as long as the
template, since a notice may stand inside a longer passage. Only texts, and
passages, that hold enough of a template's bigrams to be alike are compared.
Licences whose notices differ in a word or two are alike to the same passage; it
counts for the one it fits best.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import PLAIN, Words, grams, text_blocks, words_of

MIN_DICE = 0.8

# Usual notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

# Full licence texts, a file for each identifier.
FULL_TEXTS = Path(__file__).parent / "licence_texts"


def usual_templates() -> dict[str, list[str]]:
    """Usual notices and full licence texts by SPDX identifier."""
    full = {p.stem: [p.read_text("utf-8")] for p in sorted(FULL_TEXTS.glob("*.txt"))}
    return {k: TEMPLATES.get(k, []) + full.get(k, []) for k in sorted(TEMPLATES.keys() | full.keys())}


def _words(texts: list[str]):
    for data, starts in text_blocks(pa.array(texts, pa.string())):
        yield data, starts, words_of(data, starts, PLAIN)


def _passages(data: np.ndarray, words: Words) -> list[np.ndarray]:
    """First word of each passage (and the end): once by lines, once by runs of lines."""
    lines = np.searchsorted(np.flatnonzero(data == 10), words.starts)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    other = np.diff(text, prepend=-1) != 0
    step = np.diff(lines, prepend=-1)
    return [np.append(np.flatnonzero(other | (step > least)), len(lines)) for least in (0, 1)]


def _distinct_in_windows(places: np.ndarray, keys: np.ndarray, size: int, n: int) -> np.ndarray:
    """How many different keys lie in each window of ``size`` of the ``n`` places."""
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    before = np.full(len(places), -1)
    before[order[again + 1]] = places[order[again]]
    # A key counts in the windows that begin after its last place and reach this one.
    first = np.maximum(before, places - size) + 1
    change = np.bincount(first, minlength=n + 1) - np.bincount(places + 1, minlength=n + 1)
    return np.cumsum(change)[: max(0, n - size + 1)]


def _best_by_place(alike: list[tuple[float, str, int, int]]) -> dict[str, float]:
    """Licences with their best coefficient, from (coefficient, licence, first word,
    end): the most alike come first, and no word counts for two notices."""
    found: dict[str, float] = {}
    taken = np.zeros(max((end for *_, end in alike), default=0), bool)
    for dice, licence, first, end in sorted(alike, key=lambda a: (-a[0], a[2] - a[3], a[1])):
        if not taken[first:end].any():
            taken[first:end] = True
            found.setdefault(licence, dice)
    return found


def notices(templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE):
    """Column function: the licences whose notices a text holds, by name, with
    the best Dice coefficient of each; one licence for each place."""
    known = []
    for licence, texts in (templates or usual_templates()).items():
        for text in texts:
            known += [(licence, grams(w.hashes, 2)) for _, _, w in _words([text]) if len(w.hashes) > 1]
    every = np.unique(np.concatenate([s for _, s in known])) if known else np.zeros(0, np.uint64)
    # Licence, words less one, different bigrams, which of all bigrams, and how many of them an alike passage has.
    known = [(k, len(s), len(np.unique(s)), np.isin(every, s), min_dice / (2 - min_dice) * len(np.unique(s)) - 1e-9) for k, s in known]

    @F.arrow_udf("array<struct<licence: string, dice: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        out = []
        for data, starts in text_blocks(texts):
            words = words_of(data, starts, PLAIN)
            per_text = [[] for _ in starts[1:]]
            pairs = grams(words.hashes, 2)
            hits = np.flatnonzero(np.isin(pairs, every))
            text = np.searchsorted(words.bounds, hits, "right") - 1
            inside = hits + 1 < words.bounds[text + 1]
            hits, text = hits[inside], text[inside]
            which = np.searchsorted(every, pairs[hits])
            passages = _passages(data, words) if len(hits) else []
            for licence, size, distinct, own, least in known:
                mine = own[which]
                at, of = hits[mine], text[mine]

                for i in np.flatnonzero(np.bincount(of, minlength=1) >= least):
                    lo, hi = words.bounds[i], words.bounds[i + 1] - 1
                    places = at[np.searchsorted(of, i) : np.searchsorted(of, i, "right")]
                    if len(np.unique(pairs[places])) < least:
                        continue
                    for first in passages:
                        p, n = np.unique(np.searchsorted(first, places, "right") - 1, return_counts=True)
                        for k in p[n >= least]:
                            a, b = np.searchsorted(places, [first[k], first[k + 1] - 1])
                            both = len(np.unique(pairs[first[k] : first[k + 1] - 1])) + distinct
                            dice = 2 * len(np.unique(pairs[places[a:b]])) / both
                            if dice >= min_dice:
                                per_text[i].append((dice, licence, int(first[k] - lo), int(first[k + 1] - lo)))
                    shared = _distinct_in_windows(places - lo, pairs[places], size, hi - lo)
                    if shared.max(initial=0) >= least:
                        held = _distinct_in_windows(np.arange(hi - lo), pairs[lo:hi], size, hi - lo)
                        dice = 2 * shared / (held + distinct)
                        # Neighbouring runs are nearly as alike: the best of each stretch of the template's length stands for them.
                        near = np.flatnonzero(dice >= min_dice)
                        near = near[np.lexsort((-dice[near], near // (size + 1)))]
                        for k in near[np.unique(near // (size + 1), return_index=True)[1]].tolist():
                            per_text[i].append((float(dice[k]), licence, k, k + size + 1))
            out += [[{"licence": k, "dice": v} for k, v in sorted(_best_by_place(t).items())] for t in per_text]
        return pa.array(out, pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())])))

    return scanned


def licence_scan(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``notices`` (licence and best coefficient,
    by licence name) and ``n_licences``. Null and empty texts have none; repeated
    rows get a row each."""
    found = docs.select(F.col(id_col), notices(templates, min_dice)(F.col(text_col)).alias("notices"))
    return found.withColumn("n_licences", F.size("notices").cast("bigint"))
