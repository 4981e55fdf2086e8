"""Find credentials: fixed formats, and weak candidates whose counterpart stands nearby.

A long random-looking word alone is rarely a secret. It becomes one beside the access
identifier or the endpoint it belongs to, so weak candidates are joined with their
complementary parts within a scope of characters and reported only when such a part exists.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.spans import Span, apart_from, digest, in_order, written

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE = KINDS[:3]
# Characters between two parts of one credential at most.
SCOPE = 300
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")


def fixed_formats(text: str) -> list[Span]:
    """Assignments, access keys and long hexadecimal words, per kind from the left without overlap."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return in_order(found, KINDS)


_IDENTIFIER = re.compile(
    r"""(?<![A-Za-z0-9])(?ai:client|account|user|access_?key)_?(?ai:id|name)["']?\x20?[:=]\x20?["']?([A-Za-z0-9_.@-]{4,})"""
)
_ENDPOINT = re.compile(r"(?<![a-z])(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D\"'<>]+")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
_MIXED = (re.compile("[0-9]"), re.compile("[A-Z]"), re.compile("[a-z]"))


def _weak_parts(text: str) -> Iterator[Span]:
    if "=" in text or ":" in text:
        yield from ((*m.span(), "identifier") for m in _IDENTIFIER.finditer(text))
    if "://" in text:
        yield from ((*m.span(), "endpoint") for m in _ENDPOINT.finditer(text))
    for m in _RANDOM.finditer(text):
        if all(kind.search(m.group()) for kind in _MIXED):
            yield *m.span(), "secret"


def _near(span: Span, starts: list[int], ends: list[int], scope: int) -> bool:
    """Whether a part that does not overlap ``span`` lies within ``scope`` characters of it.

    ``starts`` and ``ends`` are those of all parts, each sorted.
    """
    after, before = bisect_left(starts, span[1]), bisect_right(ends, span[0])
    return (after < len(starts) and starts[after] - span[1] <= scope) or (before > 0 and span[0] - ends[before - 1] <= scope)


def _outside(spans: list[Span], of: list[Span]) -> list[Span]:
    """The ``spans`` that lie in none of the sorted spans ``of``, which don't overlap."""
    starts = [s[0] for s in of]
    inside = lambda s: (at := bisect_right(starts, s[0])) > 0 and s[1] <= of[at - 1][1]
    return [s for s in spans if not inside(s)]


def linked_parts(text: str, base: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak identifiers, secrets and endpoints of ``text`` that complete each other.

    A secret needs an identifier, access key or endpoint in its scope; an identifier or
    endpoint needs a secret, assigned value or hexadecimal word. No part completes one that it
    overlaps, and random-looking words in an endpoint, such as the title of a page, belong to it.
    Sorted parts are joined by binary search, so a text with many parts stays cheap.
    """
    weak = apart_from(_weak_parts(text), base)
    if not weak:
        return []
    endpoints = sorted((*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)) if "://" in text else []
    weak = _outside([s for s in weak if s[2] == "secret"], endpoints) + [s for s in weak if s[2] != "secret"]
    words = _outside([s for s in base if s[2] == "hex"], endpoints)
    secrets = [s for s in weak + base if s[2] in ("secret", "assign")] + words
    places = [s for s in weak + base if s[2] in ("identifier", "endpoint", "access")]
    sides = {kind: (sorted(s[0] for s in side), sorted(s[1] for s in side)) for kind, side in ((True, places), (False, secrets))}
    return [s for s in weak if _near(s, *sides[s[2] == "secret"], scope)]


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the credentials in its whole text.

    Null and empty texts have none. Repeated rows and null ids each get their own row;
    other columns are not read.
    """

    def make():
        def work(part):
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked")}
            for text in part.column("text").to_pylist():
                base = fixed_formats(text or "")
                linked = linked_parts(text or "", base, scope)
                kinds = [kind for _, _, kind in base]
                for kind in BASE:
                    out["n_" + kind].append(kinds.count(kind))
                out["base_sha256"].append(digest(written(base)))
                out["spans"].append(written(in_order(base + linked, KINDS)))
                out["n_linked"].append(len(linked))
            return out | {"doc_id": part.column("doc_id")}

        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), SCHEMA, make)
