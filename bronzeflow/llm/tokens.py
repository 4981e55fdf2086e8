"""Token ids of whole texts, cached by word."""

from __future__ import annotations

import functools
import os
import re
from unicodedata import is_normalized

import numpy as np

# Distinct words whose ids one Python worker keeps; beyond it the cache starts afresh.
CACHED_WORDS = 1_000_000
VOCABULARY = "word_bpe_49k.json"
# Punctuation at the end of a word has tokens of its own, so both parts can be known already.
# (A dotted capital I ends in a mark of its own in lower case.)
_LAST_MARKS = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W_İ].)[!-/:-@\[-`{-~]*(?=[ \n]|\Z)")
# Capitals whose lower case depends on their neighbours, or is more than a letter.
_ODD_CAPITALS = re.compile("[İΣ]")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the word-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encode texts with a vocabulary that drops white space and never joins words.

    Such a vocabulary gives a text the ids of its space-separated words one after the
    other, so each distinct word is encoded once. It also reads text in lower case; plain
    ASCII text is lowered at once, so that fewer words are distinct.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Words of letters alone need no further rules, and their last token is marked.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._ids: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers; null has none."""
        text = text or ""
        if "<|" not in text:  # special tokens count only as they are written
            text = _LAST_MARKS.sub(r" \g<0>", text.lower() if text.isascii() else text)
        words = text.replace("\n", " ").split(" ")
        found = list(map(self._ids.get, words))
        if None in found:
            self._learn({word for word, ids in zip(words, found, strict=True) if ids is None})
            found = [self._ids[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
        return np.frombuffer(b"".join(found), "<u4")

    def _learn(self, new: set[str]) -> None:
        if len(self._ids) + len(new) > CACHED_WORDS:
            self._ids.clear()
        plain = [word for word in new if word.isalpha() and not _ODD_CAPITALS.search(word)]
        lower = " ".join(plain).lower()
        if plain and is_normalized("NFC", lower):
            (encoded,) = self._letters.encode_batch_fast([lower], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
            raw = ids.tobytes()
            self._ids.update((word, raw[start:end]) for word, start, end in zip(plain, [0, *ends], ends, strict=False))
        other = [word for word in new if word not in self._ids]
        for word, encoded in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self._ids[word] = np.array(encoded.ids, "<u4").tobytes()


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for the vocabulary at ``path``."""
    return WordEncoder(path)
