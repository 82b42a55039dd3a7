"""Sort the suffixes of short byte strings and find equal starts."""

from __future__ import annotations

import numpy as np


def _keys(text: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """The first ``length`` bytes from each place as big-endian numbers, first bytes first."""
    padded = np.concatenate([text, np.zeros(length + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    keys = [np.ascontiguousarray(words[at + i]).view(">u8").ravel().astype(np.uint64) for i in range(0, length, 8)]
    if length % 8:
        keys[-1] >>= np.uint64(64 - 8 * (length % 8))
    return keys


def sorted_suffixes(strings: list[bytes], wanted: list[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the first ``wanted`` suffixes of each string by their first ``length`` bytes.

    Works in two stages. Suffixes smaller than the one after them are sorted
    directly. Every other one follows its successor in order, so a scan over
    the buckets of first bytes, from low to high, puts it in its place.

    Returns the string of each suffix, its place there, and whether it starts
    with the same ``length`` bytes as the suffix before it.
    """
    # A zero after each string ends it; bytes are shifted up by one to stay above it.
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    text[starts + sizes - 1] = 0
    n = len(text)

    # A suffix is smaller than its successor if the next byte unlike its first is larger.
    change = np.append(text[1:] != text[:-1], True)
    last_alike = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    smaller = text[np.minimum(last_alike + 1, n - 1)] > text
    smaller[text == 0] = True

    # Beyond the wanted suffixes, the order needs those up to the next that is sorted directly.
    used = np.zeros(n + 1, dtype=np.int32)
    next_direct = np.minimum.accumulate(np.where(smaller, np.arange(n), n)[::-1])[::-1]
    np.add.at(used, starts, 1)
    np.add.at(used, next_direct[starts + np.array(wanted) - 1] + 1, -1)
    used = np.cumsum(used[:-1]) > 0

    direct = np.flatnonzero(used & smaller)
    raw = np.where(text > 0, text - 1, 0).astype(np.uint8)
    direct = direct[np.lexsort([*_keys(raw, direct, length)[::-1], text[direct] > 0])]
    by_byte = np.searchsorted(text[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    order = []
    for byte in range(257):
        bucket = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, dtype=np.int64)
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[used[level] & ~smaller[level] & (text[level] == byte)]
        bucket.append(direct[by_byte[byte] : by_byte[byte + 1]])
        done = np.concatenate(bucket)
        order.append(done)
        before = done[done > 0] - 1
        before = before[used[before] & ~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        found, at = np.unique(text[before], return_index=True)
        for value, part in zip(found, np.split(before, at[1:]), strict=False):
            waiting[value].append(part)

    order = np.concatenate(order)
    string = np.searchsorted(starts, order, side="right") - 1
    kept = order - starts[string] < np.array(wanted)[string]
    order, string = order[kept], string[kept]
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for key in _keys(raw, order, length):
        same[1:] &= key[1:] == key[:-1]
    return string, order - starts[string], same
