"""Letter n-grams of texts as numbers, and their smoothed probabilities.

An n-gram of letters is one integer: 12 bits for each letter, the last one
lowest. A language model is a list with one entry per order, each holding
sorted arrays: the n-grams and their log probabilities, then the contexts and
the log weights with which they fall back to the next lower order. The log
values are columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BITS = 12
#: Log probability of a letter that no text had.
UNSEEN = -np.log(1 << BITS)
#: Characters that are worked on at once, so that long texts need no more memory than short ones.
PIECE = 1 << 19

Table = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def low(order: int) -> int:
    """Mask of the last ``order`` letters."""
    return (1 << BITS * order) - 1


@lru_cache
def _codes(marks: bool) -> np.ndarray:
    """The number of each character: 0 for all but letters, or for white space alone."""
    codes = np.zeros(0x110000, dtype=np.int64)
    letters = np.array([c for c in range(0x110000) if (not chr(c).isspace() if marks else chr(c).isalpha())])
    codes[letters] = 1 + letters % low(1)
    return codes


def letter_ngrams(texts: list[str | None], order: int, marks: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of ``texts``, piece by piece: of each text its index and first place, and the n-grams.

    Case is ignored, and a run of other characters counts as one gap. With
    ``marks``, case counts, and so do all characters but white space. Each text
    starts after a gap, and each of its further pieces after the one before.
    """
    pieces, held = [], 0
    for i, text in enumerate(texts):
        before = " " * order
        for at in range(0, len(text or ""), PIECE):
            piece = text[at : at + PIECE]
            pieces.append((i, before + (piece if marks else piece.lower())))
            before = _ending(pieces[-1][1], order, marks)
            held += len(pieces[-1][1])
            if held >= PIECE:
                yield _joined(pieces, order, marks)
                pieces, held = [], 0
    if pieces:
        yield _joined(pieces, order, marks)


def _ending(text: str, order: int, marks: bool) -> str:
    """The last ``order`` letters and gaps of ``text``."""
    codes, kept = _codes(marks), ""
    for c in reversed(text):
        c = c if codes[ord(c)] else " "
        if c != " " or kept[:1] != " ":
            kept = c + kept
        if len(kept) == order:
            break
    return kept.rjust(order)


def _joined(pieces: list[tuple[int, str]], order: int, marks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = _codes(marks)[np.frombuffer("".join(p for _, p in pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum([0, *[len(p) for _, p in pieces[:-1]]])
    kept = letters != 0
    kept[1:] |= letters[:-1] != 0
    for j in range(order):
        kept[starts + j] = True
    letters, starts = letters[kept], (np.cumsum(kept) - 1)[starts]
    grams = letters.copy()
    for j in range(1, order):
        grams[j:] |= letters[:-j] << BITS * j
    # The gap before a text is context only.
    own = np.ones(len(grams), dtype=bool)
    for j in range(order):
        own[starts + j] = False
    return np.array([i for i, _ in pieces]), (np.cumsum(own) - own)[starts], grams[own]


def text_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each start to the next."""
    before = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return before[np.append(starts[1:], len(values))] - before[starts]


def fit(grams: np.ndarray, counts: np.ndarray, order: int) -> list[Table]:
    """Interpolated Kneser-Ney probabilities from the counts of sorted, different n-grams."""
    levels = [(grams, counts)]
    for m in range(order - 1, 0, -1):
        # Below the highest order, what counts is after how many different letters an n-gram occurs.
        levels.append(np.unique(levels[-1][0] & low(m), return_counts=True))
    model: list[Table] = []
    for m, (keys, n) in enumerate(reversed(levels), 1):
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, context, types = np.unique(keys >> BITS, return_inverse=True, return_counts=True)
        totals = np.bincount(context, n)
        back = discount * types / totals
        below = np.exp(log_probabilities(model, keys & low(m - 1))[:, 0]) if model else np.exp(UNSEEN)
        p = (n - discount) / totals[context] + back[context] * below
        model.append((keys, np.log(p)[:, None], contexts, np.log(back)[:, None]))
    return model


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of ``values`` at ``wanted``, 0 for keys that aren't there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], 0)


def log_probabilities(model: list[Table], grams: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last letter after the others."""
    if not model:
        return np.full((len(grams), 1), UNSEEN)
    keys, p, contexts, back = model[-1]
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    out = p[at]
    missing = np.flatnonzero(keys[at] != grams)
    if len(missing):
        rest = grams[missing]
        out[missing] = _found(contexts, back, rest >> BITS) + log_probabilities(model[:-1], rest & low(len(model) - 1))
    return out
