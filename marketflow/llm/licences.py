"""Licence notices inside texts, found by the Dice coefficient over word bigrams.

A text is normalised to lower-case words.  A licence template is compared only
with stretches of the text that could reach the threshold: those with enough of
its bigrams, within the length that the coefficient allows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Says that nothing is permitted; licences often follow the same words, and then they decide.
RESERVED = "All rights reserved"
#: Wording of common licence notices, as their authors publish it.
TEMPLATES = {
    RESERVED: "All rights reserved.",
    "MIT notice": "Released under the MIT License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}
WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Bounds are widened by this much, so that no stretch exactly at the threshold is lost.
ROUNDING = 1e-6


def words(text: str | None) -> list[bytes]:
    """Lower-case letters and digits; punctuation and white space part words."""
    return (text or "").encode().translate(WORDS_ONLY).split()


class Scanner:
    """Templates as bigrams of numbered words."""

    def __init__(self, templates: dict[str, str], threshold: float):
        self.names, self.threshold = list(templates), threshold
        texts = [words(t) for t in templates.values()]
        self.numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.base = len(self.numbers) + 1
        self.bigrams = [Counter(self.pairs(t).tolist()) for t in texts]
        self.known = [np.array(sorted(b)) for b in self.bigrams]
        self.any = np.unique(np.concatenate(self.known))

    def pairs(self, tokens: list[bytes]) -> np.ndarray:
        """Bigram numbers; 0 where a word is in no template."""
        n = np.fromiter((self.numbers.get(w, 0) for w in tokens), np.int64, len(tokens))
        return np.where((n[:-1] > 0) & (n[1:] > 0), n[:-1] * self.base + n[1:], 0)

    def best_stretch(self, at: np.ndarray, shared: np.ndarray, bigrams: Counter) -> tuple[float, int, int]:
        """Best stretch of a text for one template: (Dice coefficient, first word, number of words).

        ``at`` holds the places of the ``shared`` bigrams.  The best stretch
        starts and ends at such places, and every pair of them that can reach
        the threshold is scored; of equals, the first and then the longest wins.
        """
        size, number = bigrams.total(), np.arange(len(at))
        best = (0.0, 0, 0)
        # Place i can start a stretch only if 2 * number - threshold * at rises enough from there on.
        gain = 2 * number - self.threshold * at
        starts = np.flatnonzero(np.maximum.accumulate(gain[::-1])[::-1] - gain + 2 >= self.threshold * (size + 1) - ROUNDING)
        if not len(starts):
            return best
        # A bigram counts as often as the template has it: not if that many equal ones stand between start and place.
        seen, latest = defaultdict(list), np.full(len(at), -1)
        for i, bigram in enumerate(shared.tolist()):
            if len(seen[bigram]) >= bigrams[bigram]:
                latest[i] = seen[bigram][-bigrams[bigram]]
            seen[bigram].append(i)
        longest = int(size * (2 - self.threshold) / self.threshold + ROUNDING)
        for i, end in zip(starts.tolist(), np.searchsorted(at, at[starts] + longest).tolist()):
            span = at[i:end] - at[i] + 1
            dice = 2 * np.cumsum(latest[i:end] < i) / (span + size)
            last = len(dice) - 1 - int(dice[::-1].argmax())
            if dice[last] > best[0]:
                best = (float(dice[last]), int(at[i]), int(span[last]) + 1)
        return best

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Best stretch for each template: (name, Dice coefficient, first word, number of words)."""
        found, pairs = [], self.pairs(words(text))
        places = np.flatnonzero(pairs)
        places = places[np.isin(pairs[places], self.any)]
        for name, bigrams, known in zip(self.names, self.bigrams, self.known):
            fewest = self.threshold * bigrams.total() / (2 - self.threshold) - ROUNDING
            if len(places) < fewest:
                continue
            at = places[np.isin(pairs[places], known)]
            if len(at) < fewest:
                continue  # too few shared bigrams for any stretch
            dice, first, length = self.best_stretch(at, pairs[at], bigrams)
            if dice >= self.threshold:
                found.append((name, dice, first, length))
        return sorted(found, key=lambda x: (x[0] == RESERVED, -x[1], x[0]))


def licence_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence notices in every text.

    Returns for every input row ``doc_id``, ``licence`` (the best match, or
    null), ``dice`` and ``matches``: for each template that reaches the
    threshold somewhere, its best stretch, given by first word and number of
    words.  The best match comes first, ties by name, and reserved rights come
    after any licence.  Null and empty texts match nothing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, threshold)
        for batch in batches:
            found = [scanner.scan(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "licence": [f[0][0] if f else None for f in found],
                "dice": [f[0][1] if f else None for f in found],
                "matches": [[dict(zip(("licence", "dice", "first_word", "n_words"), m)) for m in f] for f in found],
            })

    schema = "doc_id long, licence string, dice double, matches array<struct<licence: string, dice: double, first_word: long, n_words: long>>"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInPandas(run, schema)
