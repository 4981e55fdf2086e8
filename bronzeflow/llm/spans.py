"""Spans of characters in a text, and how they are written down."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Sequence

Span = tuple[int, int, str]  # start, end (exclusive), kind; in code points


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort by start, then by the place of the kind in ``kinds``."""
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def apart_from(new: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans of ``new`` that overlap none of ``taken``."""
    merged: list[list[int]] = []
    for start, end, _ in sorted(taken):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    ends = [end for _, end in merged]
    free = []
    for span in new:
        at = bisect_left(ends, span[0] + 1)
        if at == len(merged) or merged[at][0] >= span[1]:
            free.append(span)
    return free
