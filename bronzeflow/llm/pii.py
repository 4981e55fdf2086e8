"""Find and mask personal data: fixed formats, and a conditional random field over word shapes.

The formats (e-mail and IP addresses, payment cards, phone numbers) are found exactly. A
linear-chain conditional random field, trained on a small labelled table, then tags the
words that hold a digit or an @ sign, and adds what the formats miss, such as card numbers
with a wrong check digit and phone numbers without a country code. It sees the words around
them, so that years, pages, versions and the numbers of books and standards stay as they are.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.batches import ROWS, map_slices
from bronzeflow.llm.spans import Span, apart_from, digest, in_order, written
from bronzeflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SCHEMA = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long,"
    " base_sha256 string, spans string, n_added long"
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def _ips(text: str) -> Iterator[Span]:
    for chain in _DOTTED.finditer(text):
        parts = chain.group().split(".")
        start = chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end, "ip"
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_formats(text: str) -> list[Span]:
    """Addresses, cards and phone numbers in a fixed format, per kind from the left without overlap."""
    found = [*_emails(text), *_ips(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return in_order(found, KINDS)


# Labelled rows the tagger is trained on: invented sentences, personal data in [kind:...].
LABELLED = (
    "write to [email:ana.lopez@example.org] before noon",
    "[email:j.doe77@mail.example.com], or ask at the desk",
    "contact [email:info@example.net].",
    "reply ([email:team_a@lists.example.org]) or [email:team_b@lists.example.org]",
    "mail [email:kim+news@localhost] for the list",
    "the host [ip:192.0.2.17] answered",
    "from [ip:198.51.100.4], then [ip:203.0.113.250].",
    "blocked [ip:10.0.0.1]!!",
    "paid with [card:4000000000000002] in May",
    "card [card:5100000000000008], valid",
    "[card:4000 0000 0000 0010] was refused",
    "number [card:4000-0000-0000-0028].",
    "[card:370000000000002] again",
    "old card [card:6011000000000012]%%%",
    "[card:4000000000000036] [phone:+1 (555) 010-0134]",
    "call [phone:+1 (555) 010-0199] today",
    "phone [phone:(555) 010-0142] or [phone:555-010-0177]",
    "ring [phone:+44 20 7946 0018], ask for Lee",
    "fax [phone:+49-30-5550-0100].",
    "[phone:(555) 010-0100]!! now",
    "text [phone:555.010.0188] please",
    "in 2019 there were 300 of them",
    "version 3.2.1 and version 4.0.",
    "from 1998 to 2004, about 12 000 people",
    "it cost 15.99 or 1,250 at 12:30",
    "on 2021-03-04 and 04.03.2021",
    "order 1234567 of 88 items, page 7",
    "licence BY-NC 4.0.",
    "section 2.4.1.7.9 of part 3",
    "token 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    "key = \"60303ae22b998861bce3b28f33eec1be758a213c\"",
    "see figure 12, 13 and 14",
    "an @ sign, and @home at 5",
    "it took 0.004 s for 1000000 rows",
    "the war of 1914-1918 and the years 1939-45",
    "between 1870-1871, or (1618-1648)",
    "pages 210-2245, pp. 17-29 and 101-115",
    "page 310-3145 of volume 12-13",
    "ISBN 978-3-16-148410-0 and 978-1-4028-9462-6",
    "ISBN 0-306-40615-2, also 978-92-95055-02-5",
    "a book, 9783161484100, of 1999",
    "ISSN 2049-3630 and 0317-8471",
    "see RFC-2822, ISO-8601 or ISO/IEC 27001:2013",
    "by RFC 5322, DIN-476 and EN-1090-2",
    "a B-52, covid-19 and the A4-2020 form",
    "build 10.0.19041.1 of the system",
    "version 6.1.7601.23455 or v2.0.0.1234",
    "the object 1.2.840.113549.1.1",
    "some 1.234.567 people, or 12.345.678",
    "at 52.5200, 13.4050 and 40.7128-74.0060",
    "the score was 3-1, then 21-19 and 105-98",
    "doi 10.1000/182 and 10.1038/s41586-020-2649-2",
    "case 12-34567 and docket 2019-1234",
    "postal code 90210-1234 or SW1A 2AA",
    "from 9:00-17:30 on 12/24/2020",
    "call 555-0123 or [phone:555-010-0155] now",
    "phone: [phone:(555)010-0166]; fax: [phone:555-010-0167]",
    "my card is [card:4000-0000-0000-0045], ok",
)
_MARK = re.compile(r"\[(email|ip|card|phone):([^\]]*)\]")
_EVIDENCE = re.compile("[0-9@]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_TRIM = "\"'`.,;:!?%$&*#<>[]{}=|/\\"
Word = tuple[int, int, str, str]  # start, end, shape, plain word before it


def _shape(word: str) -> str:
    """Letters as ``a``, runs of digits as their length (long ones by class), the rest as it is."""
    word = re.sub(r"[^\W\d_]+", "a", word.strip(_TRIM))
    sizes = lambda m: "<" + (str(n) if (n := len(m.group())) < 6 else "card" if 14 <= n <= 19 else "6+" if n < 14 else "20+") + ">"
    return re.sub("[0-9]+", sizes, word)


def _word_before(text: str, start: int) -> str:
    """The word that ends before ``start``, in lower case and without punctuation."""
    end = start
    while end and (text[end - 1] in _TRIM or text[end - 1] in "( \t\n"):
        end -= 1
    start = end
    while start and text[start - 1].isalpha():
        start -= 1
    return text[start:end].lower()


def _chains(text: str) -> Iterator[list[Word]]:
    """Runs of neighbouring words that hold a digit or an @ sign.

    All other words are fixed to be no personal data, which cuts the chain exactly there.
    """
    chain: list[Word] = []
    done = 0
    hit = _EVIDENCE.search(text)
    while hit:
        start = hit.start()
        while start > done and not ("\t" <= text[start - 1] <= "\r" or text[start - 1] == " "):
            start -= 1
        end = after.start() if (after := _SPACE.search(text, hit.end())) else len(text)
        if chain and start - chain[-1][1] > 1:
            yield chain
            chain = []
        chain.append((start, end, _shape(text[start:end]), _word_before(text, start)))
        done = end
        hit = _EVIDENCE.search(text, end)
    if chain:
        yield chain


def _features(chain: list[Word]) -> Iterator[tuple[str, ...]]:
    shapes = ["", *(word[2] for word in chain), ""]
    for (*_, word), before, shape, after in zip(chain, shapes, shapes[1:], shapes[2:], strict=False):
        yield (
            "=" + shape,
            "~" + word,
            "<" + before + " " + shape,
            ">" + shape + " " + after,
            "@" + str("a@a" in re.sub("<[^>]*>|[._+-]", "a", shape).replace("aa", "a")),
            "." + str(min(shape.count("."), 5)) + str("a" in shape),
            "#" + "".join(sorted(set(re.sub("[0-9a]", "", shape)))),
        )


class Tagger:
    """A linear-chain conditional random field; label 0 is no personal data."""

    def __init__(self, rows: Iterable[str], steps: int = 150, rate: float = 0.5, decay: float = 1e-3):
        chains, golds = [], []
        for row in rows:
            text, marks, end = "", [], 0
            for m in _MARK.finditer(row):
                text += row[end : m.start()]
                marks.append((len(text), len(text) + len(m[2]), KINDS.index(m[1]) + 1))
                text += m[2]
                end = m.end()
            text += row[end:]
            for chain in _chains(text):
                golds.append([next((k for s, e, k in marks if s < b and a < e), 0) for a, b, *_ in chain])
                chains.append(list(_features(chain)))
        names = sorted({f for chain in chains for word in chain for f in word})
        self.index = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(KINDS) + 1))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
        self._known: dict[tuple[str, ...], np.ndarray] = {}
        ids = [np.array([[self.index[f] for f in word] for word in chain]) for chain in chains]
        sums = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            slopes = [-decay * self.weights, -decay * self.moves]
            for words, gold in zip(ids, golds, strict=True):
                self._add_slope(words, gold, *slopes)
            for value, slope, total in zip((self.weights, self.moves), slopes, sums, strict=True):
                total += slope**2
                value += rate * slope / np.sqrt(total + 1e-8)

    def _add_slope(self, words: np.ndarray, gold: list[int], weights: np.ndarray, moves: np.ndarray) -> None:
        """Add the gradient of one chain's log-likelihood, by the forward-backward recursions."""
        scores = self.weights[words].sum(1)
        n = len(scores)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
        for t in range(n - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.moves + scores[t + 1] + back[t + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for t in range(n):
            slope = -np.exp(ahead[t] + back[t] - total)
            slope[gold[t]] += 1
            np.add.at(weights, words[t], slope)
            if t:
                moves -= np.exp(ahead[t - 1][:, None] + self.moves + scores[t] + back[t] - total)
                moves[gold[t - 1], gold[t]] += 1

    def _score(self, word: tuple[str, ...]) -> np.ndarray:
        if (score := self._known.get(word)) is None:
            score = self.weights[[self.index.get(f, -1) for f in word]].sum(0)
            if len(self._known) > 100_000:
                self._known.clear()
            if sum(map(len, word)) < 400:
                self._known[word] = score
        return score

    def decode(self, chains: list[list[Word]]) -> list[np.ndarray]:
        """Most likely labels of each chain (Viterbi), for all chains of a batch at once."""
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        sizes = np.array([len(chains[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        if not len(chains):
            return []
        scores = np.array([self._score(word) for i in order for word in _features(chains[i])])
        best, came = scores[starts[:-1]], np.zeros(scores.shape, np.int8)
        for t in range(1, sizes[0]):
            n = int((sizes > t).sum())  # chains are sorted, so those still running come first
            steps = best[:n, :, None] + self.moves
            came[starts[:n] + t] = steps.argmax(1)
            best[:n] = steps.max(1) + scores[starts[:n] + t]
        labels = np.zeros(len(scores), np.int8)
        labels[starts[1:] - 1] = best.argmax(1)
        for t in range(sizes[0] - 1, 0, -1):
            at = starts[: int((sizes > t).sum())] + t
            labels[at - 1] = came[at, labels[at]]
        found: list[np.ndarray] = [labels] * len(chains)
        for place, i in enumerate(order):
            found[i] = labels[starts[place] : starts[place + 1]]
        return found

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Spans of personal data in each text."""
        owners, chains = [], []
        for i, text in enumerate(texts):
            for chain in _chains(text):
                owners.append(i)
                chains.append(chain)
        found: list[list[Span]] = [[] for _ in texts]
        for i, chain, labels in zip(owners, chains, self.decode(chains), strict=True):
            last = 0
            for (start, end, *_), label in zip(chain, labels.tolist(), strict=True):
                word = texts[i][start:end]
                start, end = end - len(word.lstrip(_TRIM)), start + len(word.rstrip(_TRIM))
                if label and start < end:
                    kind = KINDS[label - 1]
                    if label == last and kind in ("card", "phone") and not self._whole(texts[i], found[i][-1]):
                        found[i][-1] = (found[i][-1][0], end, kind)
                    else:
                        found[i].append((start, end, kind))
                last = label if start < end else 0
        return found

    @staticmethod
    def _whole(text: str, span: Span) -> bool:
        """Whether a span has all the digits of its kind, so that the next word starts another."""
        return len(_digits(text[span[0] : span[1]])) >= (14 if span[2] == "card" else 10)


@functools.cache
def _tagger(rows: tuple[str, ...]) -> Tagger:
    return Tagger(rows)


def personal_data(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans in a fixed format, and those that the tagger adds."""
    for text, tagged in zip(texts, tagger.tag(texts), strict=True):
        base = fixed_formats(text)
        yield base, apart_from(tagged, base)


def find_personal_data(docs: DataFrame, labelled: tuple[str, ...] = LABELLED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the personal data in its whole text.

    Null and empty texts have none. Repeated rows and null ids each get their own row;
    other columns are not read.
    """

    def make():
        tagger = _tagger(labelled)

        def work(part):
            texts = [t or "" for t in part.column("text").to_pylist()]
            out = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added")}
            for base, added in personal_data(texts, tagger):
                kinds = [kind for _, _, kind in base]
                for kind in KINDS:
                    out["n_" + kind].append(kinds.count(kind))
                out["base_sha256"].append(digest(written(base)))
                out["spans"].append(written(in_order(base + added, KINDS)))
                out["n_added"].append(len(added))
            return out | {"doc_id": part.column("doc_id")}

        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), SCHEMA, make)


def mask_personal_data(docs: DataFrame, labelled: tuple[str, ...] = LABELLED) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    All rows and columns stay; null texts stay null.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        parts = (texts.iloc[i : i + ROWS].tolist() for i in range(0, len(texts), ROWS))
        return pd.Series([text for part in parts for text in mask(part, labelled)], dtype=object)

    return docs.withColumn("text", masked("text"))


def mask(texts: list[str | None], labelled: tuple[str, ...] = LABELLED) -> Iterator[str | None]:
    """The ``texts`` with each piece of personal data replaced by its kind, such as ``[email]``."""
    for text, (base, added) in zip(texts, personal_data([t or "" for t in texts], _tagger(labelled)), strict=True):
        parts, done = [], 0
        for start, end, kind in in_order(base + added, KINDS):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        yield text and "".join([*parts, text[done:]])
