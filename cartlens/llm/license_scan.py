"""Licence scan: matching statistics of texts against a suffix automaton of licence wordings.

Whole licence texts, short notices and phrases form one generalised suffix automaton
over words. A text streams through it once; at every word the automaton knows the
longest run of words ending there that occurs in any of them. Phrases are found
exactly, wherever their words stand in a row. Long runs that follow each other both in
the text and in a licence are chained. A chain labels the text if it covers a whole
notice or enough words of a licence, so any paragraph will do. Where several licences
claim the same words, the one that covers most of them wins; equal ones all count.

Words are runs of ASCII letters and digits and non-ASCII characters, lower-cased
(A-Z). Null texts have no words. Every row gives one row, repeated or not.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Statements that name a licence version, and count only as a whole.
NOTICES = {
    "under the gnu general public license version 2": "gpl-2",
    "under the gnu general public license version 3": "gpl-3",
}

#: Licences whose whole texts lie in the folder `licences`, as published by their stewards.
LICENCES = (
    "apache-2", "artistic", "bsd", "cc0", "gfdl-1.2", "gfdl-1.3", "gpl-1", "gpl-2", "gpl-3", "isc",
    "lgpl-2", "lgpl-2.1", "lgpl-3", "mit", "mpl-1.1", "mpl-2", "unlicense",
)

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def licence_texts() -> dict[str, str]:
    """Text and label of every licence and notice that is looked for."""
    return NOTICES | {pkgutil.get_data(__package__, f"licences/{name}.txt").decode(): name for name in LICENCES}


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Automaton:
    """Generalised suffix automaton of word sequences, with the places where each state ends."""

    def __init__(self, sequences: list[list[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, word, ends)
                ends[last].add((number, place))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]

    def _state(self, length: int, step: dict[bytes, int], link: int, ends: list) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        ends.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: bytes, ends: list) -> int:
        """The state reached by `word`, cloned if it also stands for longer words runs."""
        target = self.step[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        clone = self._state(self.length[before] + 1, dict(self.step[target]), self.link[target], ends)
        self.link[target] = clone
        while before >= 0 and self.step[before].get(word) == target:
            self.step[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.step[last]:
            return self._split(last, word, ends)
        new = self._state(self.length[last] + 1, {}, 0, ends)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def advance(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest known run after one more word."""
        while state and word not in self.step[state]:
            state = self.link[state]
            length = self.length[state]
        after = self.step[state].get(word)
        return (after, length + 1) if after is not None else (0, 0)


class Scanner:
    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str], least_run: int, largest_gap: int, least_words: int):
        self.phrases = [(split_words(p.encode()), label) for p, label in phrases.items()]
        self.templates = [(split_words(t.encode()), label) for t, label in templates.items()]
        sequences = [w for w, _ in self.phrases + self.templates]
        self.automaton = Automaton(sequences)
        self.least_run, self.largest_gap, self.least_words = least_run, largest_gap, least_words
        # Shorter runs matter to no result, so only places where so many words match are followed.
        self.seed = min([least_run, 3, *(len(w) for w, _ in self.phrases)])
        self.seeds = {seed for words in sequences for seed in zip(*(words[i:] for i in range(self.seed)))}
        whole = {(i, len(words)): i for i, (words, _) in enumerate(self.phrases)}
        # Phrases that end where a state does: its own and those of its suffixes.
        self.complete: list[set[int]] = [set() for _ in self.automaton.ends]
        for state in sorted(range(1, len(self.complete)), key=self.automaton.length.__getitem__):
            own = {whole[e] for e in self.automaton.ends[state] if e in whole and e[1] == self.automaton.length[state]}
            self.complete[state] = own | self.complete[self.automaton.link[state]]

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """End, length and state of the longest known run at each word, where it has `seed` words or more."""
        seeds, advance = self.seeds, self.automaton.advance
        before, state, length = -2, 0, 0
        for at in [i for i, seed in enumerate(zip(*(words[i:] for i in range(self.seed)))) if seed in seeds]:
            if at != before + 1:
                state = length = 0
                for word in words[at : at + self.seed - 1]:
                    state, length = advance(state, length, word)
            state, length = advance(state, length, words[at + self.seed - 1])
            yield at + self.seed, length, state
            before = at

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of phrases, and covered spans of licences."""
        words = split_words(text)
        places, longest = [], []
        last = (-1, 0, 0)
        for run in self.runs(words):
            end, length, state = run
            if last[1] >= self.least_run and (end != last[0] + 1 or length <= last[1]):
                longest.append(last)
            last = run
            for i in self.complete[state]:
                size = len(self.phrases[i][0])
                if length >= size:
                    places.append({"label": self.phrases[i][1], "start": end - size})
        if last[1] >= self.least_run:
            longest.append(last)
        return len(words), places, self._best(self._chains(longest)) if longest else []

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Runs that follow each other in both text and licence, where they cover enough of it."""
        chains: dict[int, list[list[int]]] = {}
        found: dict[tuple[int, int], dict] = {}
        for end, length, state in runs:
            for number, place in self.automaton.ends[state]:
                template = number - len(self.phrases)
                if template < 0:
                    continue
                own = chains.setdefault(template, [])
                best = None
                for chain in own:  # [start, end, place in the licence, words covered]
                    new = min(length, end - chain[1], place - chain[2])
                    if new > 0 and end - length - chain[1] <= self.largest_gap and (best is None or chain[3] + new > best[3]):
                        best = [chain[0], end, place, chain[3] + new]
                own[:] = [c for c in own if end - c[1] <= self.largest_gap + length] + [best or [end - length, end, place, length]]
                start, _, _, covered = own[-1]
                size = len(self.templates[template][0])
                if covered >= min(size, self.least_words) and covered > found.get((template, start), {"words": 0})["words"]:
                    found[template, start] = {"label": self.templates[template][1], "start": start, "end": end, "words": covered, "share": covered / size}
        return list(found.values())

    def _best(self, spans: list[dict]) -> list[dict]:
        """Spans of which no better one takes half or more; one of each label and start."""
        kept: list[dict] = []
        for span in sorted(spans, key=lambda s: (-s["words"], s["start"], s["label"])):
            half = (span["end"] - span["start"]) / 2
            over = [k for k in kept if min(k["end"], span["end"]) - max(k["start"], span["start"]) >= half]
            if all(k["words"] == span["words"] and k["label"] != span["label"] for k in over):
                kept.append(span)
        return sorted(kept, key=lambda s: (s["start"], s["label"]))


def scan_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] | None = None, least_run: int = 4, largest_gap: int = 8, least_words: int = 20,
) -> DataFrame:
    """The id column, n_words, phrases (label, start) and spans (label, start, end, words, share) of every text.

    Places count words from 0. `templates` maps licence texts to labels (by default those of
    `licence_texts`); a span covers `words` words, which is `share` of the licence's.
    """
    templates = licence_texts() if templates is None else templates
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64()), ("share", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates, least_run, largest_gap, least_words)
        for batch in batches:
            found = [scanner.scan(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in batch.column(1).cast(pa.binary())]
            n, places, spans = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))], names=[id_col, "n_words", "phrases", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, docs[text_col].cast("string")).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, phrases array<struct<label:string,start:long>>, spans array<struct<label:string,start:long,end:long,words:long,share:double>>"
    )
