"""Sentence pieces of whole texts, each with the bytes of the text that it stands for.

A text is first normalised by the model's character map: at each place the longest mapped string is
replaced. Every normalised byte keeps the place it came from, so that the pieces, which are found in
the normalised text, lead back to the original.

Pieces never join the end of a word to the blank after it, so texts are encoded word by word, and a
word's pieces are remembered.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.words import Words, slices, text_bytes

BLANK = "▁".encode()
#: Words that are remembered before the memory starts anew.
REMEMBERED = 1_000_000


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, ends, decoded) for every row of ``docs`` (doc_id, text), by the sentence-piece model in a file.

    ``ids`` are those that the sentencepiece library gives, without marks for begin and end. Piece i
    stands for the text's UTF-8 bytes from ``ends[i - 1]`` (the first: 0) to ``ends[i]``. ``decoded``
    is the text that the ids decode to. Null and empty texts have no ids; repeated rows each get a row.
    """
    codec = PieceCodec(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encoded(b, codec), f"doc_id {kind}, ids array<int>, ends array<int>, decoded string")


def _encoded(batches: Iterator[pa.RecordBatch], codec: PieceCodec) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, ends, first = codec.encode(batch["text"])
        lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(a, pa.int32())) for a in (ids, ends)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists, pa.array(codec.decode(ids, first), pa.string())], ["doc_id", "ids", "ends", "decoded"])


class PieceCodec:
    """Encodes and decodes with a byte-pair model that spells unknown characters in bytes.

    Its file is read where it is first used, so the object can be sent to tasks.
    """

    def __init__(self, path: str):
        self.path = path
        self._forget()

    def __getstate__(self) -> dict:
        return {"path": self.path}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["path"])

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._begins = np.empty(0, np.int32), np.zeros(1, np.int64)

    @cached_property
    def _model(self):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(self.path, "rb") as file:
            model = ModelProto.FromString(file.read())
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or any(p.type == 4 for p in model.pieces):
            raise ValueError("only byte-pair models with byte fallback and without user-defined pieces are supported")
        if not model.normalizer_spec.escape_whitespaces or any(BLANK.decode() in p.piece.lstrip(BLANK.decode()) for p in model.pieces):
            raise ValueError("the model has pieces that reach across words")
        return model

    @cached_property
    def _library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._model.SerializeToString())

    @cached_property
    def _of_normalised(self):
        """The same pieces, for text that is normalised already."""
        from sentencepiece import SentencePieceProcessor

        plain = type(self._model).FromString(self._model.SerializeToString())
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=plain.SerializeToString())

    @cached_property
    def _lengths(self) -> np.ndarray:
        """Normalised bytes that each piece stands for."""
        return np.array([1 if p.type == 6 else len(p.piece.replace(BLANK.decode(), " ").encode()) for p in self._model.pieces], np.int64)

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self._model.normalizer_spec.precompiled_charsmap)

    def normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All normalised bytes in one run, where in its text the source of each ends, and where each text begins.

        Blanks are left as spaces here; in pieces they are written as ``▁``, and a text's own ``▁`` is a blank too.
        """
        spec = self._model.normalizer_spec
        data, offsets = text_bytes(texts)
        data, ends = self._map.replace(data, offsets)
        if BLANK in data.tobytes():
            data, ends = _spaced(data, ends)
        first = np.searchsorted(ends, offsets, "right")
        if spec.remove_extra_whitespaces:
            # A blank goes if it opens or closes its text or comes before another blank.
            keep = np.ones(len(data), bool)
            keep[:-1] = (data[:-1] != 32) | (data[1:] != 32)
            solid = np.flatnonzero(data != 32)
            for begin, end, low, high in zip(first[:-1], first[1:], *(np.searchsorted(solid, first[k : len(first) - 1 + k]) for k in (0, 1)), strict=True):
                keep[begin : solid[low] if high > low else end] = False
                keep[solid[high - 1] + 1 if high > low else end : end] = False
            data, ends = data[keep], ends[keep]
            first = np.searchsorted(ends, offsets, "right")
        ends = ends - np.repeat(offsets[:-1], np.diff(first))
        if spec.add_dummy_prefix:
            filled = np.diff(first) > 0
            data, ends = np.insert(data, first[:-1][filled], 32), np.insert(ends, first[:-1][filled], 0)
            first = first + np.concatenate(([0], np.cumsum(filled)))
        return data, ends, first

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in one run, the byte of its text at which each piece ends, and where each text begins."""
        data, source, first = self.normalise(texts)
        words = _blank_and_word(data, first)
        keys, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        new = [i for i, key in enumerate(keys.tolist()) if key not in self._known]
        if new:
            found = self._of_normalised.encode([data[words.starts[i] : words.ends[i]].tobytes().decode() for i in sample[new]], num_threads=1)
            self._known.update(zip(keys[new].tolist(), range(len(self._begins) - 1, len(self._begins) - 1 + len(new)), strict=True))
            self._begins = np.concatenate((self._begins, self._begins[-1] + np.cumsum([len(ids) for ids in found])))
            self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(found), np.int32)))
        at = np.array([self._known[key] for key in keys.tolist()], np.int64)[which]
        begins, sizes = self._begins[at], self._begins[at + 1] - self._begins[at]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids[np.arange(before[-1]) + np.repeat(begins - before[:-1], sizes)]
        return ids, source[np.cumsum(self._lengths[ids]) - 1], before[words.first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        flat = ids.tolist()
        return [self._library.decode(flat[a:b]) if b > a else "" for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def _spaced(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The data with a space for each ``▁``."""
    at = np.flatnonzero((data[:-2] == BLANK[0]) & (data[1:-1] == BLANK[1]) & (data[2:] == BLANK[2]))
    data, ends = data.copy(), ends.copy()
    data[at], ends[at] = 32, ends[at + 2]
    rest = np.concatenate((at + 1, at + 2))
    return np.delete(data, rest), np.delete(ends, rest)


def _blank_and_word(data: np.ndarray, first: np.ndarray) -> Words:
    """Each run of blanks with the word after it, as one word."""
    begins = data == 32
    begins[1:] &= ~begins[:-1]
    begins[first[:-1][first[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, first))


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, and what replaces them."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled, np.uint32, size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size :]
        root = self._below(0) if size else 0
        #: First bytes that some source string has.
        self.opens = np.array([bool(size) and self.units[root ^ b] & 0x800000FF == b for b in range(256)])

    def _below(self, at: int) -> int:
        """Where the children of a node lie: its offset is stored in 21 bits, shifted by a byte if one more bit says so."""
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source string at a place, if there is one."""
        node, found = self._below(0), None
        for i in range(at, len(data)):
            node ^= data[i]
            if self.units[node] & 0x800000FF != data[i]:
                break
            ends, node = self.units[node] & 0x100, self._below(node)
            if ends:
                begin = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.strings[begin : self.strings.index(b"\0", begin)]
        return found

    def replace(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The data with all source strings replaced, and for each new byte the end of its source in the data."""
        if not self.units:
            return data, np.arange(1, len(data) + 1)
        raw, out, ends, done = data.tobytes(), [], [], 0
        borders = iter(offsets[1:].tolist())
        border = next(borders)
        for at in np.flatnonzero(self.opens[data]).tolist():
            while at >= border:
                border = next(borders)
            if at < done or (found := self.longest(raw[at : min(border, at + 64)], 0)) is None:
                continue
            out += [raw[done:at], found[1]]
            ends += [np.arange(done + 1, at + 1), np.full(len(found[1]), at + found[0])]
            done = at + found[0]
        out.append(raw[done:])
        ends.append(np.arange(done + 1, len(raw) + 1))
        return np.frombuffer(b"".join(out), np.uint8), np.concatenate(ends)
