"""Licence wording in texts: naming phrases, and templates whose fixed wording must match word for word.

A template is compiled into an automaton over words. Each state waits for one word; optional
regions can be stepped over and replaceable regions take a limited number of any words. A
template's search starts only where its first fixed words stand, so most texts never run one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.license_templates import PHRASES, TEMPLATES
from ledgerline.llm.words import Words, non_alphanumeric_bytes, slices, split_words

MATCHES = "array<struct<label: string, template: boolean, start: long, words: long>>"


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs`` (doc_id: long, text).

    Words are runs of digits, letters a-z and characters beyond ASCII, with A-Z in lower case.
    A match has its label, whether a template or a phrase gave it, its first word (from 0) and
    its number of words. Every place of every phrase counts, and so does each place at which a
    template's whole fixed wording stands. Null and empty texts have no words and no matches;
    repeated rows each get a row.
    """
    automata = [Automaton(label, text) for label, text in templates.items()]
    return docs.select("doc_id", "text").mapInArrow(lambda b: _scanned(b, dict(phrases), automata), f"doc_id long, n_words long, matches {MATCHES}")


def _hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), non_alphanumeric_bytes(), lower=True).hashes.tolist()


class Automaton:
    """A template as steps: a word to match, or a jump over an optional region, or any word.

    ``words[i]`` is the hash that state i waits for (None: any word will do), ``jumps[i]`` the
    states that can be taken in its place without reading a word.
    """

    def __init__(self, label: str, template: str):
        self.label = label
        self.words: list[int | None] = []
        self.jumps: list[list[int]] = []
        begun = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|(?:(?!\[\[|\]\]|<<\d+>>).)+", template, re.DOTALL):
            if part == "[[":
                begun.append(self._add(None, jump_only=True))
            elif part == "]]":
                self.jumps[begun.pop()].append(len(self.words))
            elif part.startswith("<<"):
                many = int(part[2:-2])
                end = len(self.words) + many
                for _ in range(many):
                    self.jumps[self._add(None)].append(end)
            else:
                for word in _hashes(part):
                    self._add(word)

    def _add(self, word: int | None, jump_only: bool = False) -> int:
        self.words.append(-1 if jump_only else word)
        self.jumps.append([len(self.words)] if jump_only else [])
        return len(self.words) - 1

    @cached_property
    def opening(self) -> tuple[int, list[int]]:
        """The first three words in a row that every match holds before anything else but a leading optional region."""
        at = self.jumps[0][1] if self.words[0] == -1 else 0
        return at, self.words[at : at + 3]

    def match(self, words: list[int], begin: int) -> int | None:
        """The end of the longest match whose first fixed word is ``words[begin]``."""
        states, end = self._reached({self.opening[0]}), None
        for i in range(begin, len(words) + 1):
            if len(self.words) in states:
                end = i
            if i == len(words) or not states:
                break
            states = self._reached({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[i])})
        return end

    def _reached(self, states: set[int]) -> set[int]:
        """The states and all that their jumps lead to."""
        todo, found = list(states), set(states)
        while todo:
            s = todo.pop()
            new = [t for t in self.jumps[s] if t not in found] if s < len(self.jumps) else []
            found.update(new)
            todo += new
        return found


def _places(words: Words, owner: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Words at which the phrase begins, whole and in one text."""
    at = np.flatnonzero(words.hashes == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= len(words.hashes)]
    for j, word in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + j] == np.uint64(word)]
    return at[owner[at] == owner[at + len(phrase) - 1]]


def _scanned(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], automata: list[Automaton]) -> Iterator[pa.RecordBatch]:
    named = [(_hashes(phrase), label) for phrase, label in phrases.items()]
    for batch in slices(batches):
        words = split_words(batch["text"], non_alphanumeric_bytes(), lower=True)
        owner = words.text_of_word()
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for phrase, label in named:
            for at in _places(words, owner, phrase):
                found[owner[at]].append({"label": label, "template": False, "start": at - words.first[owner[at]], "words": len(phrase)})
        for automaton in automata:
            for at in _places(words, owner, automaton.opening[1]):
                begin = words.first[owner[at]]
                end = min(words.first[owner[at] + 1], at + len(automaton.words))  # a step reads one word at most
                if (stop := automaton.match(words.hashes[at:end].tolist(), 0)) is not None:
                    found[owner[at]].append({"label": automaton.label, "template": True, "start": at - begin, "words": stop})
        kind = pa.list_(pa.struct([("label", pa.string()), ("template", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(words.first), pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])
