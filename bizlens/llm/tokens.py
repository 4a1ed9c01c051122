"""Fast, exact token ids of texts with public BPE tokenizer files.

BPE never merges across the pieces a tokenizer first splits a text into, and both
supported kinds split at white space. So the ids of a text are the joined ids of
its words, and each worker remembers the ids of words it has seen. A memory
that is full starts anew; results never depend on it.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

#: All characters that Unicode counts as white space.
SPACES = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_SPACE = re.compile(f"[{SPACES}]+")
_LED_WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Blanks for Python but not for the tokenizers.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Marks that always stand apart from a letter before them.
_TAIL = ".,!?;:*$&%#|"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> list[str]:
    """The printable character that byte-level BPE files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Ids of words as little-endian bytes, computed on first use."""

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.most_words = most_words
        spec = json.loads(tokenizer_json)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.drops_blanks = kinds == ["NFC", "Replace", "Lowercase"]
        byte_level = spec["normalizer"] is None and spec["pre_tokenizer"]["type"] == "ByteLevel"
        self.by_words = self.drops_blanks or byte_level and not spec["pre_tokenizer"]["add_prefix_space"]
        self.letters = _byte_letters()

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` without special tokens, ``width`` bytes each."""
        if not self.by_words:
            return self._ids(text)
        if len(self) > self.most_words:
            self.clear()
        if not self.drops_blanks:
            words = _LED_WORD.findall(text)
        elif any(c in text for c in _SEPARATORS):
            words = [w for w in _SPACE.split(text) if w]
        else:
            words = text.split()
        return b"".join(map(self.__getitem__, words))

    def _pack(self, ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(self.width, "little") for i in ids)

    def _ids(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        out = self[word] = self._new(word)
        return out

    def _new(self, word: str) -> bytes:
        bare = word if self.drops_blanks else word.lstrip(SPACES)
        lead = word[: len(word) - len(bare)]
        if lead not in ("", " "):
            if not bare:
                return self._ids(word)
            # A run of blanks is one piece, but for its last one: a space joins the word.
            led = self[" " + bare] if lead[-1] == " " else self._ids(lead[-1]) + self[bare]
            return (self._ids(lead[:-1]) if len(lead) > 1 else b"") + led
        core = bare.rstrip(_TAIL)
        if core and len(core) < len(bare) and core[-1].isalpha():
            return self[lead + core] + self[bare[len(core) :]]
        if bare.isalpha() and ord(max(bare)) < 0x300:
            # Only letters, in composed form: one piece, which the model can take as it is.
            if self.drops_blanks and bare != bare.lower():
                return self[bare.lower()]
            letters = "".join([self.letters[b] for b in word.encode()])
            return self._pack([t.id for t in self.model.tokenize(letters)])
        return self._ids(word)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(tokenizer_json)
