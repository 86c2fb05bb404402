"""Token ids of texts, with a bounded memory of words already encoded."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words kept per worker process before the memory is started afresh.
MOST_WORDS = 400_000
#: Longer words are not kept, so that the memory is bounded in bytes too.
LONGEST_KEPT = 100
#: Lower-case Latin letters and ASCII punctuation but the apostrophe: such words split into runs of either.
_PLAIN = re.compile(r"[a-zß-öø-ÿ!-&(-/:-@\[-`{-~]+")
_RUNS = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")


class WordEncoder(dict):
    """Ids of a tokenizer that drops white space and case, word by word.

    Maps a word to its ids as little-endian 32-bit numbers. Words of plain letters and punctuation go
    straight to the tokenizer's model; all others through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if _PLAIN.fullmatch(lower) and "<|" not in lower:
            runs = _RUNS.findall(lower)
            ids = [t.id for run in runs for t in self._model.tokenize(run if run.isascii() else self._bytes.pre_tokenize_str(run)[0][0])]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids if word else []
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if len(self) > MOST_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, _words(text or ""))), "<u4")


def _words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.replace("\n", " ").split(" ")
    return text.lower().replace("\n", " ").split(" ")


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one per worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
