"""Find licence statements in texts, whole phrases and reworded or cut templates.

The words of all templates and phrases form one generalised suffix automaton.
A text streams through it once, which gives the longest template run ending at
each word.  Long runs of the same template that follow each other with small
gaps are chained into one span, so a notice still counts where names were
filled in, words changed or its end is missing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.llm.automaton import SuffixAutomaton
from encore.llm.words import as_bytes, terms

#: Phrases that state a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Standard notices of common licences, with their labels.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

FOUND = ("n_words bigint, phrases array<struct<label:string,start:bigint,stop:bigint>>, "
         "templates array<struct<label:string,start:bigint,stop:bigint,covered:double>>")
_SPAN = [("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]
_ARROW = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct(_SPAN))),
                    ("templates", pa.list_(pa.struct([*_SPAN, ("covered", pa.float64())])))])


class LicenseScanner:
    """Automaton of phrases and templates.

    ``run``: words that a template run needs to count; ``gap``: words that may lie between two runs of a chain;
    ``share``: part of a template that a chain must cover to be reported.
    """

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str],
                 run: int = 5, gap: int = 12, share: float = 0.5):
        self.gap, self.share = gap, share
        self.phrases = [(terms(text.encode()), label) for text, label in phrases.items()]
        self.templates = [(terms(text.encode()), label) for text, label in templates.items()]
        if any(len(words) < run for words, _ in self.templates):
            raise ValueError(f"a template needs {run} words or more")
        self.whole = SuffixAutomaton((words for words, _ in self.phrases), 1 + max((len(w) for w, _ in self.phrases), default=0))
        self.parts = SuffixAutomaton((words for words, _ in self.templates), run)

    def scan(self, words: list[bytes]) -> dict:
        phrases = [{"label": self.phrases[number][1], "start": stop - size, "stop": stop}
                   for stop, length, state in self.whole.matches(words)
                   for size, number in self.whole.wholes[state] if size <= length]
        return {"n_words": len(words), "phrases": phrases, "templates": self._chains(self.parts.matches(words))}

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Chain windows of each template in the order of both texts, and keep those that cover enough of it."""
        open_chains: dict[int, dict] = {}
        done = []
        for stop, _, state in matches:
            for number, at in self.parts.windows[self.parts.window_state(state)]:
                chain = open_chains.get(number)
                width = self.parts.window
                if chain is None or at <= chain["at"] or stop - width - chain["stop"] > self.gap:
                    if chain:
                        done.append((number, chain))
                    chain = open_chains[number] = {"start": stop - width, "covered": 0, "at": at - width, "stop": stop - width}
                chain["covered"] += min(width, at - chain["at"], stop - chain["stop"])
                chain["at"], chain["stop"] = at, stop
        found = [{"label": self.templates[number][1], "start": chain["start"], "stop": chain["stop"],
                  "covered": chain["covered"] / len(self.templates[number][0])}
                 for number, chain in [*done, *open_chains.items()]]
        return sorted((x for x in found if x["covered"] >= self.share), key=lambda x: (x["start"], x["stop"], x["label"]))


def licenses(spark: SparkSession, text: Column | str, phrases: Mapping[str, str] = PHRASES,
             templates: Mapping[str, str] = TEMPLATES) -> Column:
    """Column of the licence statements in a text column, with places in words counted from 0.

    ``phrases`` are all places where a phrase's words stand consecutively, overlapping ones included;
    ``templates`` are chains with the share of the template that they cover.  A null or empty text has no words
    and no statements.
    """
    shared = spark.sparkContext.broadcast(LicenseScanner(phrases, templates))

    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.scan(terms(text)) for text in as_bytes(batch)], _ARROW)

    return F.arrow_udf(search, FOUND)(text)
