"""Token ids of whole texts, with each word's ids looked up once they are known."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import blank_bytes, split_words

#: Words that are remembered before the memory starts anew.
REMEMBERED = 1_000_000


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins what blanks part.

    Its file is read where it is first used, so the object can be sent to tasks. Ids need to fit into
    16 bits.
    """

    def __init__(self, path: str):
        self.path = path
        self._forget()

    def __getstate__(self) -> dict:
        return {"path": self.path}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["path"])

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._known_parts: dict[str, list[int]] = {}
        self._ids, self._begins = np.empty(0, np.uint16), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one run, each followed by ``end``, and where each text begins."""
        words = split_words(texts, blank_bytes())
        keys, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        new = [i for i, key in enumerate(keys.tolist()) if key not in self._known]
        if new:
            spelled = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[first[new]], words.ends[first[new]], strict=True)]
            ids, lengths = self._encode_words(spelled)
            self._known.update(zip(keys[new].tolist(), range(len(self._begins) - 1, len(self._begins) - 1 + len(new)), strict=True))
            self._begins = np.concatenate((self._begins, self._begins[-1] + np.cumsum(lengths)))
            self._ids = np.concatenate((self._ids, ids))
        at = np.array([self._known[key] for key in keys.tolist()], np.int64)[which]
        begins, lengths = self._begins[at], self._begins[at + 1] - self._begins[at]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.arange(before[-1]) + np.repeat(begins - before[:-1], lengths)].astype(np.uint32)
        ends = before[words.first]
        return np.insert(ids, ends[1:], end), ends + np.arange(len(ends))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one run, and their number for each."""
        flat: list[int] = []
        lengths = []
        for word in words:
            before = len(flat)
            if "<|" in word:  # may hold a special token
                flat += self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                for part in self._parts(word):
                    if (ids := self._known_parts.get(part)) is None:
                        ids = self._known_parts[part] = [token.id for token in self._tokenizer.model.tokenize(part)]
                    flat += ids
            lengths.append(len(flat) - before)
        return np.array(flat, np.uint16), np.array(lengths, np.int64)

    def _parts(self, word: str) -> list[str]:
        """What the tokenizer's normaliser and splitter make of a word; plain words needn't ask them."""
        if self._plain_letters and word.isascii():
            if word.isalpha():
                return [word.lower()]
            if word[-1] in ".,;:!?" and word[:-1].isalpha():
                return [word[:-1].lower(), word[-1]]
        if self._tokenizer.normalizer:
            word = self._tokenizer.normalizer.normalize_str(word)
        return [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    @cached_property
    def _plain_letters(self) -> bool:
        """Whether this tokenizer lower-cases ASCII letters and splits a word only before its punctuation."""
        sample, normalizer = "AbcdefghijklmNOPQRSTUVWXYz", self._tokenizer.normalizer
        split = lambda word: [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word))]
        return bool(normalizer) and all(split(sample + mark) == [sample.lower(), *mark] for mark in ("", *".,;:!?"))
