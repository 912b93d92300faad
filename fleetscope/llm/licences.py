"""Licence scans: word-bigram Dice coefficient between passages of a text and licence templates.

Case and punctuation are ignored. A template is compared with every passage of its own length in
words. The Dice coefficient bounds how many bigrams a passage must share, so a text with fewer
is ruled out for that template before any passage is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import LOWER, blocks, shingle_hashes, span_hash, text_column, words

DICE = 0.8

_FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
)
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """Short notices of a GNU licence."""
    return tuple(f"{start} under the GNU {name}{comma} version {version}." for start in ("This work is licensed", "Licensed", "Released") for comma in (",", ""))


# Usual notices by SPDX identifier; "BSD" is the sentence that all BSD licences begin with.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    ),
    "GPL-2.0": (*_gnu("General Public License", "2"), f"This program is free software; {_FREE.format('General Public License', ';', '2')}"),
    "GPL-3.0": (*_gnu("General Public License", "3"), f"This program is free software: {_FREE.format('General Public License', ',', '3')}"),
    "LGPL-2.1": (*_gnu("Lesser General Public License", "2.1"), f"This library is free software; {_FREE.format('Lesser General Public License', ';', '2.1')}"),
    "LGPL-3.0": (*_gnu("Lesser General Public License", "3"), f"This program is free software: {_FREE.format('Lesser General Public License', ',', '3')}"),
    "AGPL-3.0": (*_gnu("Affero General Public License", "3"), f"This program is free software: {_FREE.format('Affero General Public License', ',', '3')}"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "BSD": (_BSD[0],),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", f"{_BSD[0]}: {_BSD[1]}"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", f"{_BSD[0]}: {_BSD[1]} {_BSD[2]}"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
} | {
    f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {law} License.",
    )
    for version, law in (("3.0", "Unported"), ("4.0", "International"))
    for short, name in _CREATIVE.items()
}
# Words that tell licences with almost the same notice apart; so do numbers.
TELLING = "affero lesser library sharealike noncommercial noderivatives sa nc nd".split()

_PART = np.zeros(256, bool)
_PART[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _bigrams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: its rows, each document's first word, and all word and bigram hashes."""
    for block in blocks(texts):
        clean = LOWER[block.data]
        block.data = np.where(_PART[clean], clean, np.uint8(32))
        found = words(block)
        single = span_hash(block.prefix(), found.start, found.end)
        yield block.rows, found.first, single, shingle_hashes(single, 2)


def _hashed(text: str) -> tuple[np.ndarray, np.ndarray]:
    (_, _, single, pairs), = _bigrams(pa.array([text]))
    return single, pairs


def licence_matches(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Licences named in each document: ``doc_id, licence, dice, passages``.

    One row for each document and licence with a passage whose Dice coefficient with one of its
    templates is 0.8 or more: the best coefficient, and how many separate passages there are.
    A passage must hold the numbers of the template, and of the words that tell licences apart just
    those of the template. Among templates that fit the same passage, the one that shares most of
    its bigrams names it; ties go to the better coefficient, then to the first by name. Missing, empty and
    one-word texts give no rows, nor does an empty table. Repeated rows give repeated results; other
    columns are ignored.
    """
    named = [(name, text) for name, texts in sorted(templates.items()) for text in texts]
    hashed = [_hashed(text) for _, text in named]
    sets = [(np.unique(pairs), len(pairs)) for _, pairs in hashed]
    telling = _hashed(" ".join(TELLING))[0]
    numbers = np.unique(np.concatenate([_hashed(n)[0] for _, text in named for n in re.findall("[0-9]+", text)] or [np.zeros(0, np.uint64)]))
    marks = [(set(single[np.isin(single, numbers)].tolist()), set(single[np.isin(single, telling)].tolist())) for single, _ in hashed]
    every = np.unique(np.concatenate([s for s, _ in sets]))
    member = np.stack([np.isin(every, s) for s, _ in sets], axis=1).astype(np.int16)
    # Fewer shared bigrams cannot reach the coefficient, whatever the passage.
    least = np.array([DICE * len(s) / 2 for s, _ in sets])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), []
            for rows, first, single, pairs in _bigrams(text_column(batch)):
                place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
                hits = np.flatnonzero(every[place] == pairs)
                doc = np.searchsorted(first, hits, "right") - 1
                inside = hits + 1 < first[doc + 1]  # not across documents
                hits, doc = hits[inside], doc[inside]
                if not len(hits):
                    continue
                found, start = np.unique(doc, return_index=True)
                possible = np.add.reduceat(member[place[hits]], start, axis=0, dtype=np.int32) >= least
                ends = np.append(start[1:], len(hits))
                for i in np.flatnonzero(possible.any(axis=1)):
                    d = found[i]
                    fits = best(single, pairs, hits[start[i] : ends[i]], first[d], first[d + 1] - 1, np.flatnonzero(possible[i]))
                    out += [(rows.start + int(d), *m) for m in fits]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([o[0] for o in out], pa.int64())), pa.array([o[1] for o in out], pa.string()), pa.array([o[2] for o in out], pa.float64()), pa.array([o[3] for o in out], pa.int32())],
                names=["doc_id", "licence", "dice", "passages"],
            )

    def best(single: np.ndarray, pairs: np.ndarray, hits: np.ndarray, low: int, high: int, possible: np.ndarray) -> list[tuple[str, float, int]]:
        fits = []
        for t in possible:
            name, (wanted, length), (own_numbers, own_words) = named[t][0], sets[t], marks[t]
            mine = hits[np.isin(pairs[hits], wanted)]
            # A best passage may be taken to start at a shared bigram, or to end at the text's end.
            for start in np.unique(np.minimum(mine, max(low, high - length))):
                end = min(start + length, high)
                if np.searchsorted(mine, end) - np.searchsorted(mine, start) < least[t]:
                    continue
                passage = np.unique(pairs[start:end])
                shared = int(np.isin(passage, wanted, assume_unique=True).sum())
                dice = 2 * shared / (len(passage) + len(wanted))
                held = single[start : end + 1]
                if dice >= DICE and own_numbers <= set(held.tolist()) and own_words == set(held[np.isin(held, telling)].tolist()):
                    fits.append((-shared, -dice, name, int(start), int(end)))
        taken, found = [], {}
        for _, dice, name, start, end in sorted(fits):
            if all(end <= s or e <= start for s, e in taken):
                taken.append((start, end))
                top, n = found.get(name, (0.0, 0))
                found[name] = (max(top, -dice), n + 1)
        return [(name, float(top), n) for name, (top, n) in sorted(found.items())]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, licence string, dice double, passages int")
