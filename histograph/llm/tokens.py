"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

#: Words whose ids one worker keeps at most; longer ones are not kept.
KEPT_WORDS = 240_000
LONG_WORD = 64

_SPECIAL = b"<|"
_TRAILING = b".,;:!?|#*$%&"
#: Lower-case letters of Latin-1, which are letters to any tokenizer and have no shorter form.
_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LOWER = re.compile(f"[{_LATIN}]+")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON, read where the job is started and sent along with it.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordTokenizer(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit numbers.

    It is for tokenizers that lower-case, drop white space and never join what white
    space separates, so that a text's ids are those of its words in order.  Real text
    repeats its words, so most are a dictionary lookup.  When half of :data:`KEPT_WORDS` are new, they
    replace the older half, from which words still in use move over.
    """

    def __init__(self, spec: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        self._older: dict[bytes, bytes] = {}
        # how the model's vocabulary spells each letter
        self._spelling = {ord(x): self._tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in _LATIN[26:]}

    def __missing__(self, word: bytes) -> bytes:
        if word in self._older:
            return self._keep(word, self._older[word])
        core = word.rstrip(_TRAILING)
        if _LOWER.fullmatch(core.decode()):  # the lower-case letters are one piece, the signs after them another
            ids = b"".join(self._piece(x) for x in (core, word[len(core) :]) if x)
        else:
            ids = _packed(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return self._keep(word, ids)

    def _piece(self, piece: bytes) -> bytes:
        ids = self.get(piece) or self._older.get(piece)
        if ids is None:
            ids = _packed([x.id for x in self._tokenizer.model.tokenize(piece.decode().translate(self._spelling))])
            self._keep(piece, ids)
        return ids

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= LONG_WORD:
            if len(self) >= KEPT_WORDS // 2:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if _SPECIAL not in text:  # special tokens are told by their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """The tokenizer of this worker process, made once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(spec)
