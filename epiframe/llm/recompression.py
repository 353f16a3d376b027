"""Locally consistent symbols of word sequences, by rounds of run and pair compression.

Each round replaces maximal runs of one symbol, then pairs ``ab`` whose first
symbol falls in the left half and whose second in the right half of a
pseudo-random split of all symbols.  A symbol's name is a hash of what it
replaces, so every executor gives the same content the same name without a
shared dictionary.  Whether a symbol arises depends only on a few neighbours:
its *context*.  Wherever the words of the context repeat, so does the symbol.
"""

from __future__ import annotations

import numpy as np

from epiframe.llm.hashing import U64, mix

FAR = np.int64(1) << np.int64(40)
ROUNDS = "rpppp"


def symbols(words: np.ndarray, first: np.ndarray, rounds: str = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and contexts ``[lo, hi)`` of the symbols after ``rounds`` (``r`` runs, ``p`` pairs).

    ``words`` are word hashes of several documents one after the other;
    ``first`` holds each document's first word.  A context that reaches the
    edge of its document ends at ``-FAR`` or ``FAR``: such a symbol is certain
    in no window.
    """
    names = words.copy()
    lo = np.arange(len(words), dtype=np.int64)
    hi = lo + 1
    head = np.zeros(len(words) + 1, dtype=bool)
    head[first] = True
    for level, kind in enumerate(rounds):
        n = len(names)
        if n == 0:
            break
        # What the neighbours' contexts add; the document's edge counts as unknown.
        before = np.where(head[:-1], -FAR, np.concatenate([lo[:1], lo[:-1]]))
        after = np.where(head[1:], FAR, np.concatenate([hi[1:], hi[-1:]]))
        if kind == "r":
            start = head[:-1].copy()
            start[1:] |= names[1:] != names[:-1]
            i = np.flatnonzero(start)
            j = np.append(i[1:], n) - 1
            length = j - i + 1
            lo, hi = np.minimum(before[i], lo[i]), np.maximum(after[j], hi[j])
            names = np.where(length > 1, mix(names[i] + length.astype(U64) * U64(0xD6E8FEB86659FD93)), names[i])
        else:
            left = (mix(names + U64(level + 1)) & U64(1)).astype(bool)
            joins = left.copy()
            joins[:-1] &= ~left[1:] & ~head[1:-1]
            joins[-1] = False
            second = np.zeros(n, dtype=bool)
            second[1:] = joins[:-1]
            # A lone left symbol depends on its successor, a lone right one on its predecessor.
            lone = ~joins & ~second
            new_lo = np.where(lone & ~left, np.minimum(before, lo), lo)
            new_hi = np.where(lone & left, np.maximum(after, hi), hi)
            i = np.flatnonzero(~second)
            j = i + joins[i]
            lo, hi = np.minimum(new_lo[i], new_lo[j]), np.maximum(new_hi[i], new_hi[j])
            names = np.where(joins[i], mix(names[i] * U64(3) + mix(names[j] + U64(level))), names[i])
        keep = head[:-1][i]
        head = np.append(keep, True)
    return names, lo, hi


def anchors(names: np.ndarray, lo: np.ndarray, hi: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """For each window start, the number of the symbol that stands for it, or -1.

    Of the symbols whose context lies in the window it is the one with the
    smallest scrambled name, the leftmost of equals.  Equal windows therefore
    choose the same symbol at the same offset.
    """
    bits = max(24, len(names).bit_length())
    best = np.full(n_words + 1, ~U64(0), dtype=U64)
    usable = np.flatnonzero((hi - lo <= window) & (lo >= 0) & (hi < FAR))
    rank = (mix(names[usable] ^ U64(0x5851F42D4C957F2D)) >> U64(bits) << U64(bits)) | usable.astype(U64)
    lo, hi = lo[usable], hi[usable]
    for back in range(window):
        at = lo - back
        fits = (at >= 0) & (at + window >= hi)
        np.minimum.at(best, at[fits], rank[fits])
    found = (best & U64((1 << bits) - 1)).astype(np.int64)
    found[best == ~U64(0)] = -1
    return found[:n_words]
