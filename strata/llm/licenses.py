"""Licence wording in texts, found with templates.

A template is a licence's wording with marked regions: optional ones may be missing, and
replaceable ones stand for any words, up to a number, or for one of several words. It is compiled
into an automaton over words, which accepts a passage only if all mandatory words match exactly.
Beside that, the plain names of common licences are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Names of licences and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification
    are permitted provided that the following conditions are met {1} redistributions of source code
    must retain the above copyright notice this list of conditions and the following disclaimer {1}
    redistributions in binary form must reproduce the above copyright notice this list of conditions
    and the following disclaimer in the documentation and or other materials provided with the
    distribution"""
_BSD_DISCLAIMER = """this software is provided [[by {20}]] as is and any express|expressed or
    implied warranties including but not limited to the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed in no event shall {20} be liable for any direct
    indirect incidental special exemplary or consequential damages including but not limited to
    procurement of substitute goods or services loss of use data or profits or business
    interruption however caused and on any theory of liability whether in contract strict liability
    or tort including negligence or otherwise arising in any way out of the use of this software
    even if advised of the possibility of such damage"""
_ISC_GRANT = """permission to use copy modify and [[or]] distribute this software for any purpose
    with or without fee is hereby granted"""
_ISC_DISCLAIMER = """the software is provided as is and {12} disclaims|disclaim all warranties with
    regard to this software including all implied warranties of merchantability and fitness in no
    event shall {12} be liable for any special direct indirect or consequential damages or any
    damages whatsoever resulting from loss of use data or profits whether in an action of contract
    negligence or other tortious action arising out of or in connection with the use or performance
    of this software"""
_CREATIVE_COMMONS = {
    "nc": "nc|noncommercial|non [[commercial]]", "sa": "sa|sharealike|share [[alike]]",
    "nd": "nd|noderivatives|noderivs|no [[derivatives]] [[derivative works]]"}

#: Licence wordings. [[ ]] encloses an optional region; {n} stands for up to n words, and a|b for
#: one of these words.
TEMPLATES = {
    "mit-notice": "[[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a
        copy of this software and associated documentation files the software to deal in the
        software without restriction including without limitation the rights to use copy modify
        merge publish distribute sublicense and or sell copies of the software and to permit persons
        to whom the software is furnished to do so subject to the following conditions the above
        copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software the software is provided as
        is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement in no
        event shall {20} be liable for any claim damages or other liability whether in an action of
        contract tort or otherwise arising from out of or in connection with the software or the
        use or other dealings in the software""",
    "apache-2.0": """licensed under the apache license version 2 0 [[the license you may not use
        this {3} except in compliance with the license you may obtain a copy of the license
        at]]""",
    "apache-1.1": f"""{_BSD_CONDITIONS} {{1}} the end user documentation included with the
        redistribution if any must include the following
        acknowledgment|acknowledgement|acknowlegement this product includes software developed by
        {{20}} alternately this acknowledgment|acknowledgement|acknowlegement may appear in the
        software itself if and wherever such third party
        acknowledgments|acknowledgements|acknowlegements normally appear {{1}} the names|name
        {{20}} must not be used to endorse or promote products derived from this software without
        prior written permission for written permission please contact {{8}} products derived from
        this software may not be called {{8}} nor may {{8}} appear in their name|names without
        prior written permission of {{8}} {_BSD_DISCLAIMER}""",
    "openssl": f"""{_BSD_CONDITIONS} {{1}} all advertising materials mentioning features or use of
        this software must display the following acknowledgment this product includes software
        developed by the openssl project for use in the openssl toolkit {{4}} {{1}} the names
        openssl toolkit and openssl project must not be used to endorse or promote products derived
        from this software without prior written permission for written permission please contact
        {{8}} products derived from this software may not be called openssl nor may openssl appear
        in their names without prior written permission of the openssl project {{1}}
        redistributions of any form whatsoever must retain the following acknowledgment this
        product includes software developed by the openssl project for use in the openssl toolkit
        {{4}} {_BSD_DISCLAIMER}""",
    "gpl-notice": """licensed under the [[terms of the]] gnu general public license [[as published
        by the free software foundation]] [[either]] version {1}""",
    "gpl-text": """this program is free software you can redistribute it and or modify it under
        the terms of the gnu general public license as published by the free software foundation
        either version {1} of the license or at your option any later version""",
    "lgpl-notice": """under the [[terms of the]] gnu lesser|library general public license [[as
        published by the free software foundation]] [[either]] version {1}""",
    "agpl-notice": """under the [[terms of the]] gnu affero general public license [[as published by
        the free software foundation]] [[either]] version {1}""",
    "mpl-notice": """under|to the [[terms of the]] mozilla public license [[version]] [[v]] 1|2
        0|1""",
    "bsd-notice": """under the [[terms of the]] [[new]] [[2 clause]] [[3 clause]] bsd [[style]]
        license""",
    "bsd": f"""{_BSD_CONDITIONS} [[{{1}} all advertising materials mentioning features or
        use of this software must display the following acknowledgement|acknowledgment this product
        includes software developed by {{20}}]] [[{{1}} neither the {{20}} nor the names of {{8}}
        may be used to endorse or promote products derived from this software without specific
        prior written permission]] {_BSD_DISCLAIMER}""",
    "isc": f"""{_ISC_GRANT} provided that the above copyright notice and this permission notice
        appear in all copies {_ISC_DISCLAIMER}""",
    "0bsd": f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
} | {
    f"cc-{variant}": " ".join([
        "licensed|released|distributed|published|available under [[a]] [[the]] [[terms of the]]",
        "[[creative]] cc|commons [[cc]] by|attribution",
        *(_CREATIVE_COMMONS[part] for part in variant.split("-")[1:]),
        "1|2|3|4 0|5 [[international|unported|generic]]"])
    for variant in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")}

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


@dataclass
class Automaton:
    """States are numbered; from each one, a word or any word leads on, or a free step."""

    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    any_word: dict[int, int] = field(default_factory=dict)
    free: dict[int, set[int]] = field(default_factory=dict)
    anchor: bytes = b""  # the longest run of mandatory words, which every match contains

    def _reach(self, states: set[int]) -> set[int]:
        reached, new = set(states), list(states)
        while new:
            fresh = self.free.get(new.pop(), set()) - reached
            reached |= fresh
            new += fresh
        return reached

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted passage from ``start`` ends."""
        states, end = self._reach({0}), None
        for position in range(start, len(words) + 1):
            if len(self.words) - 1 in states:
                end = position
            if position == len(words) or not states:
                break
            states = self._reach(
                {self.words[s][words[position]] for s in states if words[position] in self.words[s]}
                | {self.any_word[s] for s in states if s in self.any_word})
        return end


def compile_template(template: str) -> Automaton:
    """Build the automaton of a template; optional regions don't nest."""
    automaton, run, runs, opened = Automaton(), [], [], None
    for token in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
        state = len(automaton.words) - 1
        if token == "[[":
            opened = state
        elif token == "]]":
            automaton.free.setdefault(opened, set()).add(state)
            opened = None
        elif token[0] == "{":
            for _ in range(int(token[1:-1])):
                automaton.any_word[len(automaton.words) - 1] = len(automaton.words)
                automaton.words.append({})
            for skipped in range(state, len(automaton.words) - 1):
                automaton.free.setdefault(skipped, set()).add(len(automaton.words) - 1)
        else:
            for word in token.split("|"):
                automaton.words[state][word.encode()] = len(automaton.words)
            automaton.words.append({})
            if opened is None and "|" not in token:
                run.append(token)
                continue
        runs.append(run)
        run = []
    automaton.anchor = " ".join(max([*runs, run], key=len)).encode()
    return automaton


def split_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits, in lower case, and of all other characters from U+0080."""
    return text.encode().translate(_WORD_BYTES).split()


def scan(text: str, automata: dict[str, Automaton]) -> dict:
    """What ``find_licenses`` returns for one text."""
    words = split_words(text)
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        start, before, at = 0, 0, joined.find(wanted := f" {phrase} ".encode())
        while at >= 0:
            start += joined.count(b" ", before, at)
            places.append(start)
            base.add(label)
            before, at = at, joined.find(wanted, at + 1)
    accepted, spans = set(), []
    for name, automaton in automata.items():
        if b" " + automaton.anchor + b" " in joined:
            starts = {word for state in automaton._reach({0}) for word in automaton.words[state]}
            for start, word in enumerate(words):
                if word in starts and (end := automaton.match(words, start)) is not None:
                    accepted.add(name)
                    spans.append((name, start, end))
    return {"n_words": len(words), "n_base": len(places),
            "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | accepted)),
            "score": 1.0 if accepted else 0.5 if base else 0.0,
            "spans": [{"label": name, "start": start, "end": end} for name, start, end in spans]}


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Licence names and wordings in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places that name a licence in PHRASES),
    ``first_word`` and ``last_word`` (where the first and last of these start, or null),
    ``base_labels``, ``labels`` (with those of accepted templates), ``score`` (1 for an
    accepted template, 0.5 for names alone, else 0) and ``spans`` (label, first word and end
    of each accepted passage). A null or empty text has no words. Repeated rows stay.
    """
    automata = {name: compile_template(template)
                for name, template in (templates or TEMPLATES).items()}
    schema = pa.schema([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                      ("end", pa.int64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist(
                [scan(text.as_py() or "", automata) for text in batch["text"]], schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns],
                                             ["doc_id", *schema.names])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, n_base long, first_word long, last_word long,"
              " base_labels string, labels string, score double,"
              " spans array<struct<label: string, start: long, end: long>>")
