"""Exact token ids from a ``tokenizers`` file, with every distinct piece of text merged only once.

Encoding a text as one string repeats the same merges for each occurrence of a word. Both supported
layouts split a text before merging, and never join what stands on two sides of a word gap, so a text
can be cut there, each piece looked up in a bounded memo, and only new pieces handed to the library's
model. Texts that the cuts cannot be proven for go to the library whole; the ids are the same either way.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Entries of a memo before it starts anew; about 100 MB in a Python worker.
MEMO_ENTRIES = 400_000
MEMO_KEY_CHARS = 48
#: The Unicode white space characters, as the tokenizer files' patterns see them.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters that only Python's own splitting takes for white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: White space beside a space, where that is not a space too.
_RUNS = re.compile("[@] | [@]".replace("@", SPACE.replace(" ", "", 1)))
#: The split of byte-level files: contractions, words, numbers and signs with one space before them, white space.
_BYTE_LEVEL = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^@\p{L}\p{N}]+|[@]+(?![^@])|[@]+").replace("@", SPACE)
#: How byte-level vocabularies write bytes: printable ones as they are, the rest from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TEXT = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_text(piece: str) -> str:
    """The piece as byte-level vocabularies spell it."""
    space, word = (_BYTE_TEXT[32], piece[1:]) if piece[:1] == " " else ("", piece)
    return space + word if word.isascii() and word.isalnum() else piece.encode().decode("latin-1").translate(_BYTE_TEXT)


class _Memo(dict):
    """Remembers ``make(key)`` for short keys. When half full it starts anew, but still takes what it needs from before."""

    def __init__(self, make):
        super().__init__()
        self._make, self._before = make, {}

    def __missing__(self, key):
        value = self._before.pop(key, None)
        if value is None:
            value = self._make(key)
        if len(key) <= MEMO_KEY_CHARS:
            if 2 * len(self) >= MEMO_ENTRIES:
                self._before = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """``ids(text)``: the library's ids without added special tokens, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            config = json.load(f)
        self.library = Tokenizer.from_file(tokenizer_file)
        self.vocab_size = self.library.get_vocab_size(with_added_tokens=True)
        self.specials = [t["content"] for t in config["added_tokens"]]
        self._plain_words = not any(s.strip().isalpha() for s in self.specials)
        self._model = self.library.model
        self._merged = _Memo(self._merge)
        before, normalizer = config.get("pre_tokenizer") or {}, config.get("normalizer")
        steps = before.get("pretokenizers", [])
        self.pieces, self.piece_ids = (lambda text: [text]), self.whole
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not normalizer:
            self._pattern = regex.compile(_BYTE_LEVEL)
            self.pieces, self.piece_ids = self._spaced_words, self._split
        elif [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
            self.pieces, self.piece_ids = self._words, self._lower_word
        self._known = _Memo(self.piece_ids)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self._known.__getitem__, self.pieces(text)))

    def whole(self, text: str) -> bytes:
        """The ids as the library itself gives them."""
        return self._packed(self.library.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _merge(self, piece: str) -> bytes:
        return self._packed([t.id for t in self._model.tokenize(byte_text(piece))])

    def _split(self, piece: str) -> bytes:
        if self._plain_words and piece.removeprefix(" ").isalpha():
            return self._merge(piece)  # remembered as a whole piece, so not once more as a part
        if any(s in piece for s in self.specials):
            return self.whole(piece)
        return b"".join([self._merged[p] for p in self._pattern.findall(piece)])

    def _spaced_words(self, text: str) -> list[str]:
        """Cuts before each single space; a text with longer runs of white space, or a special string, stays whole."""
        if "\0" in text or "  " in text or " \n" in text or "\n " in text or _RUNS.search(text) or any(s in text for s in self.specials):
            return [text]
        return text.replace(" ", "\0 ").split("\0")

    def _words(self, text: str) -> list[str]:
        return [text] if any(c in text for c in _SEPARATORS) else text.split()

    def _lower_word(self, word: str) -> bytes:
        """Letters up to U+017F are composed already, and Python lowers them as the library does, but for U+0130."""
        if not word.isascii() and (max(word) > "\u017f" or "\u0130" in word):
            return self.whole(word)
        return self._merged[word.lower()] if word.isalpha() else self._split_lower(word)

    def _split_lower(self, word: str) -> bytes:
        if any(c in word for c in _SEPARATORS) or any(s in word for s in self.specials):
            return self.whole(word)
        return b"".join([self._merged[p] for p in self._pattern.findall(word.lower())])


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return PieceEncoder(tokenizer_file)
