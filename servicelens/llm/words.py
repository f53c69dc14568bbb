"""Hashes of a text's words and word windows, computed with numpy in bounded slices.

A word's hash is a polynomial over its bytes modulo 2**64, then mixed; a
window's hash is the same polynomial over the hashes of its words. Prefix sums
make the cost of a window independent of its length. Equal words always have
equal hashes; different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np

_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_SLICE = 1 << 20

_powers: dict[int, np.ndarray] = {}


def byte_table(separators: bytes) -> np.ndarray:
    """A lookup table that is true for every byte that belongs to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are everything between ASCII white space.
NOT_SPACE = byte_table(bytes(range(0x09, 0x0E)) + b" ")
#: Words are runs of ASCII digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _SLICE + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values))[: len(values)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _power_table(pow(base, -1, 1 << 64), len(values))[starts])


def word_hashes(raw: bytes, in_word: np.ndarray = NOT_SPACE) -> np.ndarray:
    """One unsigned 64-bit hash per word of `raw`, in order.

    Works through the text in slices that end between words, so memory beyond
    the result stays near that of one slice (or of the longest word).
    """
    parts, at, size = [], 0, _SLICE
    while at < len(raw):
        part = np.frombuffer(raw, np.uint8, min(size, len(raw) - at), at)
        inside = in_word[part]
        if at + len(part) < len(raw) and inside[-1]:
            gaps = np.flatnonzero(~inside)
            if not len(gaps):
                size *= 2
                continue
            part, inside = part[: gaps[-1] + 1], inside[: gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        if len(edges):
            parts.append(_span_hashes(part.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2], _WORD_BASE))
        at, size = at + len(part), _SLICE
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words; empty if there are fewer words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - length + 1)
    return _span_hashes(words, starts, starts + length, _WINDOW_BASE)


def choices(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every `span` consecutive hashes, the position of the least one (the first of equal ones)."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.argmin(windows, axis=1) + np.arange(len(windows))
