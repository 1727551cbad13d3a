"""A model of texts as bits, mixed from several predictors in the logistic domain.

Each text is read byte by byte, and each byte bit by bit, in a code that spends fewer bits on
common bytes. A predictor looks up the bits seen so far and some of the bytes before them, across
words, in a hashed table of how often a 0 or a 1 followed. A mixer adds the predictors' log odds with weights; which weights apply depends on
the longest context that the tables know and on the bit's place. The weights are learned from
texts that the tables haven't counted, and every text goes on adapting most of its own as it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import blank_bytes, split_words

#: Bytes of context of each predictor, within the text.
ORDERS = (0, 1, 2, 3, 4, 6, 10)
#: Slots of each predictor's table.
SLOTS = 1 << 20
#: Words end with a blank, texts with a line feed.
WORD_END, TEXT_END = 32, 10
#: Bytes of a text after which its weights adapt, texts that are scored side by side, and the size of the steps.
_STRETCH, _LANES, _RATE = 64, 64, 0.002
#: Texts from which weights are learned side by side.
_ABREAST = 256
#: Bytes that are counted at a time.
_COUNTED = 1 << 18
#: Later parts of bytes that are scored at a time.
_LATER = 1 << 14
#: Log odds are kept in one byte each, so that a predictor's table fits into a core's cache.
_STEP = np.float32(1 / 8)
_CONTEXT, _NODE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ByteCode:
    """Every byte as one to three parts of 4 bits. The arrays are by byte, or by part and byte."""

    sizes: np.ndarray  # parts of the byte
    values: np.ndarray  # bits of the part
    begun: np.ndarray  # a number for the parts before it


def byte_code(counts: np.ndarray | None = None) -> ByteCode:
    """The code with the fewest parts for bytes that occur so often; without counts, all bytes take two."""
    order = np.arange(256) if counts is None else np.argsort(-counts, kind="stable")
    short = 0  # so many bytes take one part, and so many three parts are left over for every 16 of the others
    if counts is not None:
        rarer = np.concatenate((np.cumsum(counts[order][::-1])[::-1], [0]))
        short = min(range(16), key=lambda n: rarer[n] + rarer[256 - 16 * n])
    rank, long = np.arange(256), 256 - 16 * short
    pair = np.where(rank < long, rank - short, long - short + (rank - long) // 16)
    first = np.where(rank < short, rank, short + pair // 16)
    sizes, values, begun = np.empty(256, np.uint8), np.empty((3, 256), np.uint8), np.empty((3, 256), np.uint64)
    sizes[order] = 1 + (rank >= short) + (rank >= long)
    values[:, order] = first, pair % 16, (rank - long) % 16
    begun[:, order] = 0 * rank, first + 1, np.maximum(pair, 0) + 17
    return ByteCode(sizes, values, begun)


@dataclass(frozen=True)
class ByteMixer:
    odds: np.ndarray  # of a 1 by predictor and slot, in steps; 0 where nothing was seen
    weights: np.ndarray  # by known contexts and bit, then predictor and a constant
    code: ByteCode = field(default_factory=byte_code)


def spell(texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts' words in lower case, with the ends of words and texts, and where each text begins."""
    words = split_words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), blank_bytes(), lower=True)
    sizes, owner = words.ends - words.starts, words.text_of_word()
    begins = np.cumsum(sizes + 1) - sizes - 1 + owner
    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, sizes + 1, len(words.first) - 1).astype(np.int64) + 1)))
    data = np.full(starts[-1], WORD_END, np.uint8)
    data[starts[1:] - 1] = TEXT_END
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data[np.repeat(begins, sizes) + inner] = words.data[np.repeat(words.starts, sizes) + inner]
    return data, starts


def _tile(data: np.ndarray, starts: np.ndarray, texts: np.ndarray, begin: np.ndarray, wide: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts side by side: of each the bytes from ``begin`` on, plus 1, with those of the longest context before them
    (0: not in the text), and which of the tile's places lie in the text."""
    place = begin[:, None] + np.arange(-max(ORDERS), wide)
    inside = (place >= 0) & (place < np.diff(starts)[texts][:, None])
    codes = (data[np.where(inside, starts[texts][:, None] + place, 0)].astype(np.uint64) + np.uint64(1)) * inside
    return codes, inside[:, max(ORDERS) :].reshape(-1)


def _tiles(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All texts in tiles of about the same size, the longest first."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    for first in range(0, len(order), _ABREAST):
        texts, begin = order[first : first + _ABREAST], 0
        while n := int(np.searchsorted(-sizes[texts], -begin)):
            texts = texts[:n]
            wide = min(max(_STRETCH, _ABREAST * _STRETCH // n), int(sizes[texts[0]]) - begin)
            yield _tile(data, starts, texts, np.full(n, begin), wide)
            begin += wide


def _stretches(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in lanes, a stretch of each at a time; a text that ends leaves its lane to the next one.

    Gives the lanes in use, which texts they hold, which of these begin, and their tile.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    lanes = np.arange(min(_LANES, len(order)))
    texts, begin, following = order[lanes], np.zeros(len(lanes), np.int64), len(lanes)
    while len(lanes):
        yield lanes, texts, begin == 0, *_tile(data, starts, texts, begin, _STRETCH)
        begin = begin + _STRETCH
        over = np.flatnonzero(begin >= sizes[texts])
        new = order[following : following + len(over)]
        following += len(new)
        texts, begin[over[: len(new)]] = texts.copy(), 0
        texts[over[: len(new)]] = new
        lanes, texts, begin = (np.delete(x, over[len(new) :]) for x in (lanes, texts, begin))


def _parts(codes: np.ndarray, inside: np.ndarray, code: ByteCode, all_places: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a tile's bytes: its number, the places that have it, its bits, and the predictors' slots.
    With ``all_places``, the first part comes with places outside the texts too.

    A context and a part share one hash: the slots of its bits differ in the last 4 bits only.
    """
    before = max(ORDERS)
    wide, contexts = codes.shape[1] - before, np.empty((len(ORDERS), len(codes), codes.shape[1] - before), np.uint64)
    seen = np.zeros(contexts.shape[1:], np.uint64)
    for back in range(before + 1):
        if back:
            seen *= _CONTEXT
            seen += codes[:, before - back : before - back + wide]
        if back in ORDERS:
            np.multiply(seen + np.uint64(back), _NODE, out=contexts[ORDERS.index(back)])
    contexts = contexts.reshape(len(ORDERS), -1)
    here = (codes[:, before:].reshape(-1) - np.uint64(1)).astype(np.uint8)
    for part in range(3):
        at = np.arange(len(here)) if all_places and not part else np.flatnonzero(inside & (code.sizes[here] > part))
        if not len(at):
            return
        keys = contexts.take(at, axis=1) if len(at) < len(here) else contexts.copy()
        keys ^= code.begun[part][here[at]] * _NODE
        keys ^= keys >> np.uint64(29)
        keys *= _CONTEXT
        keys >>= np.uint64(44)
        yield part, at, code.values[part][here[at]], keys.view(np.int64)


def _bit(values: np.ndarray, j: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit j of parts, and what it changes in the slot: a number for the bits before it."""
    return (values >> (3 - j)) & 1, 1 << j | values >> (4 - j)


def count_bits(data: np.ndarray, starts: np.ndarray, times: np.ndarray, counts: np.ndarray, code: ByteCode | None = None) -> None:
    """Add to counts[predictor, bit, slot] the bits of texts that occur so many times.

    Equal parts in equal contexts are gathered by sorting, so that each is added once.
    """
    code, before, sizes = code or byte_code(), max(ORDERS), np.diff(starts)
    # One row of all texts, each after as many empty places as the longest context has.
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(starts)) * before, sizes)
    codes, weights = np.zeros(len(data) + before * len(sizes), np.uint64), np.zeros(len(data) + before * len(sizes), np.float32)
    codes[place], weights[place] = data + np.uint64(1), np.repeat(times, sizes)
    for begin in range(before, len(codes), _COUNTED):
        row, weight = codes[None, begin - before : begin + _COUNTED], weights[begin : begin + _COUNTED]
        for often in np.unique(weight[weight > 0]):
            for _, _, values, keys in _parts(row, weight == often, code):
                for k, key in enumerate(keys):
                    found = np.sort((key << 4 | values).astype(np.uint32))
                    ends = np.flatnonzero(np.append(found[1:] != found[:-1], True))
                    found, n = found[ends].astype(np.int64), np.diff(ends, prepend=-1).astype(np.float32) * often
                    for j in range(4):
                        bit, node = _bit(found & 15, j)
                        np.add.at(counts[k].reshape(-1), (found >> 4 ^ node) + bit * SLOTS, n)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 from counts of 0 and 1, in steps of ``_STEP``; rare contexts stay nearer to even."""
    return np.clip(np.rint(np.log((counts[1] + 0.05) / (counts[0] + 0.05)) / _STEP), -127, 127).astype(np.int8)


def starting_weights() -> np.ndarray:
    out = np.full(((len(ORDERS) + 1) * 12, len(ORDERS) + 1), 0.3, np.float32)
    out[:, -1] = 0
    return out


def _inputs(odds: np.ndarray, values: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of a part: the bits, the predictors' log odds and a constant, and how many contexts are known."""
    slots, found, inputs = np.empty(len(values), np.int64), np.empty(len(values), np.int8), np.ones((len(keys) + 1, len(values)), np.float32)
    for j in range(4):
        bit, node = _bit(values, j)
        node, known = node.astype(np.int64), np.zeros(len(values), np.uint8)
        for k, key in enumerate(keys):
            np.bitwise_xor(key, node, out=slots)
            odds[k].take(slots, mode="wrap", out=found)
            inputs[k] = found
            known += found != 0
        inputs[:-1] *= _STEP
        yield bit, inputs, known


def _by_text(x: np.ndarray, texts: int) -> np.ndarray:
    return x.reshape(len(x), texts, -1).transpose(1, 0, 2)


def _mixed(inputs: np.ndarray, known: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Weighted sums of the inputs, with weights by text, known contexts and input; texts are equally long."""
    sums = weights @ _by_text(inputs, texts)
    place = np.arange(len(known)).reshape(texts, -1)
    place += np.arange(texts)[:, None] * (sums[0].size - place.shape[1])
    return sums.reshape(-1).take(place.reshape(-1) + known * np.int64(place.shape[1]), mode="wrap")


def _changes(inputs: np.ndarray, known: np.ndarray, error: np.ndarray, texts: int) -> np.ndarray:
    """Sums of error times input by text, known contexts and input; texts are equally long."""
    errors = (known == np.arange(len(inputs), dtype=np.uint8)[:, None]) * error
    return _by_text(errors, texts) @ _by_text(inputs, texts).transpose(0, 2, 1)


def _mixed_alike(inputs: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """As ``_mixed``, with the same weights for all texts. One large matrix product would take other tasks' cores."""
    return sum(x * weight.take(known, mode="wrap") for x, weight in zip(inputs, weights.T.copy()))


def learn_weights(odds: np.ndarray, texts: Iterator[tuple[np.ndarray, np.ndarray]], code: ByteCode | None = None, rate: float = 0.05) -> tuple[np.ndarray, int]:
    """Weights after one pass over spelled texts, with steps that shrink as a weight's gradients add up; and the bytes read."""
    weights, size, code = starting_weights(), 0, code or byte_code()
    by_bit = weights.reshape(-1, 12, weights.shape[1])
    steps = np.full((12, len(by_bit), weights.shape[1]), 1e-3, np.float32)
    for data, starts in texts:
        size += len(data)
        for codes, inside in _tiles(data, starts):
            share = 1 / np.float32(inside.sum())
            for part, _, values, keys in _parts(codes, inside, code):
                for j, (bit, inputs, known) in enumerate(_inputs(odds, values, keys), 4 * part):
                    mixed = np.clip(_mixed_alike(inputs, known, by_bit[:, j]), -30, 30)
                    error = (bit - 1 / (1 + np.exp(-mixed))) * share
                    change = np.stack([np.bincount(known, x, len(inputs)) for x in inputs * error], axis=1)
                    steps[j] += change**2
                    by_bit[:, j] += rate * change / np.sqrt(steps[j])
    return weights, size


def _rest(model: ByteMixer, part: int, texts: np.ndarray, values: np.ndarray, keys: np.ndarray, out: np.ndarray) -> None:
    """Add the log10 probabilities of later parts of bytes to their texts'."""
    weights = model.weights.reshape(-1, 12, model.weights.shape[1])
    right = np.ones(len(values))
    for j, (bit, inputs, known) in enumerate(_inputs(model.odds, values, keys), 4 * part):
        right *= 1 / (1 + np.exp((1 - bit * np.float32(2)) * np.clip(_mixed_alike(inputs, known, weights[:, j]), -20, 20)))
    out += np.bincount(texts, np.log10(right), len(out))


def score_words(model: ByteMixer, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, its end included.

    The weights for first parts of bytes, which are most of all parts, adapt after each stretch of a text,
    by what was read of that text alone.
    """
    out, gates = np.zeros(len(starts) - 1), len(ORDERS) + 1
    fresh = model.weights.reshape(gates, 12, 1, -1).transpose(1, 2, 0, 3)[:4]  # by bit, lane, known contexts and input
    weights, later = np.repeat(fresh, _LANES, axis=1), {1: [], 2: []}
    for lanes, texts, begins, codes, inside in _stretches(data, starts):
        n, right = len(lanes), np.ones(len(inside))
        weights[:, lanes[begins]] = fresh
        for part, at, values, keys in _parts(codes, inside, model.code, all_places=True):
            if part:
                later[part].append((texts[at // _STRETCH], values, keys))
                continue
            for j, (bit, inputs, known) in enumerate(_inputs(model.odds, values, keys)):
                now, sign = weights[j, lanes], bit * np.float32(2) - 1
                good = 1 / (1 + np.exp(-sign * np.clip(_mixed(inputs, known, now, n), -20, 20)))
                right *= good
                weights[j, lanes] = now + _changes(inputs, known, _RATE * sign * (1 - good) * inside, n)
        out[texts] += (np.log10(right) * inside).reshape(n, -1).sum(axis=1)
        for part, some in later.items():
            if sum(len(values) for _, values, _ in some) >= _LATER:
                _rest(model, part, *(np.concatenate(x, axis=-1) for x in zip(*some)), out)
                some.clear()
    for part, some in later.items():
        if some:
            _rest(model, part, *(np.concatenate(x, axis=-1) for x in zip(*some)), out)
    return out
