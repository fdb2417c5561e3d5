"""Byte-pair token ids of whole texts, with a cache of words. Added tokens, such as <|endoftext|>, are one id each."""

from __future__ import annotations

import json
import re

import numpy as np

#: The split pattern that byte-level BPE vocabularies of this family are defined with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 300_000
#: White space on both sides of a space: there the split before a word depends on more than the word.
_ODD_SPACE = re.compile(r"\s (?:\s|$)")


def _byte_of_char() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens(dict):
    """Maps a word that follows a space to its packed ids (little-endian, 32 bits each)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else "((?!))")
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def pack(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.pack(" " + word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Packed ids of a whole text. The texts between added tokens are split into words on their own."""
        return b"".join(self.added[part] if i % 2 else self.between(part) for i, part in enumerate(self.marks.split(text)))

    def between(self, text: str) -> bytes:
        """Packed ids of a text without added tokens."""
        if _ODD_SPACE.search(text):
            return self.pack(text)
        first, *rest = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, rest))
