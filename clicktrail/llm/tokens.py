"""Encoding texts with a tokenizer file, remembering the ids of words already seen.

A byte-level or word-level tokenizer always starts a new token where a space
follows a word, so a text's ids are those of its words, one after the other.
Words repeat far more often than texts, which makes looking them up several
times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import re
from array import array

import regex
from tokenizers import Tokenizer

#: A space that starts a new token: the one after a word.
WORD_END = re.compile(r"(?<=\S) ")
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Characters that normalisation to composed form leaves alone and whose class every Unicode version shares.
PLAIN = re.compile(r"[\t\n\r -~¡-ÿ]*")
#: How the byte-level scheme splits a text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_WORDS = 800_000


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit integers.

    The mapping itself holds the ids of words that follow a space.  It starts
    afresh when it has grown to ``MOST_WORDS``, so memory stays bounded.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        with open(tokenizer_path, encoding="utf-8") as f:
            parts = json.load(f)
        self.pattern, self.lower = self._split_rule(parts.get("pre_tokenizer") or {}, parts.get("normalizer") or {})
        self.characters = _byte_characters()

    @staticmethod
    def _split_rule(split: dict, normal: dict) -> tuple[regex.Pattern | None, bool]:
        """The split pattern, and whether letters are lower-cased; no pattern where the file asks for something else."""
        steps = [n["type"] for n in normal.get("normalizers", [normal] if normal else [])]
        kinds = [s["type"] for s in split.get("pretokenizers", [split]) if s]
        if not set(steps) <= {"NFC", "Replace", "Lowercase"}:
            return None, False
        if kinds == ["ByteLevel"] and not split.get("add_prefix_space") and split.get("use_regex", True):
            return regex.compile(BYTE_LEVEL_PATTERN), "Lowercase" in steps
        if kinds == ["Split", "ByteLevel"] and split["pretokenizers"][0]["behavior"] == "Removed" and "Regex" in split["pretokenizers"][0]["pattern"]:
            return regex.compile(split["pretokenizers"][0]["pattern"]["Regex"]), "Lowercase" in steps
        return None, False

    def _encode(self, text: str) -> bytes:
        if self.pattern is None or not PLAIN.fullmatch(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        ids = array("I")
        merge = self.tokenizer.model.tokenize
        for part in self.pattern.findall(text.lower() if self.lower else text):
            plain = part.isascii() and part.isalnum()
            ids.extend([t.id for t in merge(part if plain else part.encode().decode("latin-1").translate(self.characters))])
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        first, *words = WORD_END.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for each file in each worker process, shared by its tasks."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
    return _encoders[tokenizer_path]
