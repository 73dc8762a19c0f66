"""Hashes of the words and character n-grams of whole texts, computed in numpy a bounded piece at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

PIECE_CHARS = 1 << 19
WHITE_SPACE = re.compile("[ \t-\r]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined_pieces(parts: Iterable[tuple[int, str]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of uncut (row, part) pairs, joined up to a piece's size: (codes, row of each part, bounds of the parts)."""
    joined, rows, held = [], [], 0

    def piece():
        codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return codes, np.array(rows), np.concatenate([[0], np.cumsum([len(p) for p in joined])]).astype(np.int64)

    for row, part in parts:
        if joined and held + len(part) > PIECE_CHARS:
            yield piece()
            joined, rows, held = [], [], 0
        joined.append(part)
        rows.append(row)
        held += len(part)
    if joined:
        yield piece()


def text_pieces(texts: Iterable[str], overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of ``texts`` in pieces of bounded size: (codes, row of each part, bounds of the parts).

    A text longer than a piece is cut into parts that repeat ``overlap`` characters,
    so that every n-gram of ``overlap`` + 1 characters lies in exactly one part.
    """
    return joined_pieces((row, text[start:start + PIECE_CHARS + overlap]) for row, text in enumerate(texts)
                         for start in range(0, max(1, len(text) - overlap), PIECE_CHARS))


def whole_word_parts(text: str) -> Iterator[str]:
    """``text`` in parts of about a piece's size that never cut a word."""
    start = 0
    while start < len(text) or not start:
        space = WHITE_SPACE.search(text, start + PIECE_CHARS)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = max(end, 1)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` code points from each position; positions near the end have none."""
    length = max(0, len(codes) - size + 1)
    total = np.zeros(length, dtype=np.uint64)
    for k in range(size):
        total = total * MULTIPLIER + codes[k:k + length]
    return mix(total)


def part_sums(values: np.ndarray, bounds: np.ndarray, gram: int) -> np.ndarray:
    """Sum of ``values`` over the n-grams of ``gram`` characters that lie inside each part."""
    first, end = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - gram + 1)
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[np.minimum(end, len(values))] - running[np.minimum(first, len(values))]


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of every word: a run of characters other than ASCII white space."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    # Place within the word decides a character's factor, so equal words hash alike anywhere.
    lengths = ends - starts
    letters = codes[~space].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = np.cumprod(np.full(int(lengths.max()), MULTIPLIER | np.uint64(1), dtype=np.uint64))
    return mix(np.add.reduceat(letters * factors[place], first)), starts


def shingle_sets(texts: Iterable[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    pending: list[str] = []

    def sets():
        parts = ((row, part + "\n") for row, text in enumerate(pending) for part in whole_word_parts(text))
        hashes, rows = [], []
        for codes, own, bounds in joined_pieces(parts):
            codes = codes + (((codes >= 65) & (codes <= 90)) << 5).astype(np.uint32)
            found, starts = word_hashes(codes)
            hashes.append(found)
            rows.append(own[np.searchsorted(bounds, starts, side="right") - 1])
        flat = np.concatenate(hashes)
        ends = np.cumsum(np.bincount(np.concatenate(rows), minlength=len(pending)))
        runs = np.zeros(max(0, len(flat) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs = runs * MULTIPLIER + flat[k:k + len(runs)]
        runs = mix(runs)
        for first, end in zip(np.append(0, ends[:-1]), ends):
            if end - first >= words:
                yield np.unique(runs[first:end - words + 1])
            else:
                whole = np.full(min(1, end - first), end - first, dtype=np.uint64)
                for value in flat[first:end]:
                    whole = mix(whole * MULTIPLIER + value)
                yield whole

    held = 0
    for text in texts:
        if pending and held + len(text) > PIECE_CHARS:
            yield from sets()
            pending, held = [], 0
        pending.append(text)
        held += len(text)
    if pending:
        yield from sets()
