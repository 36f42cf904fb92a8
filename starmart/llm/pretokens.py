"""Pieces of texts that a byte-level BPE vocabulary encodes independently."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import cache


@cache
def _pattern() -> re.Pattern:
    """Contractions, then words, numbers and other signs with an optional blank before, then white space."""
    kinds = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        ranges = kinds.get(unicodedata.category(chr(code))[0])
        if ranges is not None:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    letter, digit = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in kinds[k]) for k in "LN")
    blank = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{blank}{letter}{digit}]+|[{blank}]+(?![^{blank}])|[{blank}]+"
    )



#: A blank that doesn't begin a pre-token.
_LOOSE_BLANK = re.compile(r" (?:\s|$)")


class PreTokenizer:
    """Splits texts as the vocabulary's own library does; special strings in a text stay whole."""

    def __init__(self, vocabulary: str):
        special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = frozenset(special)
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._pieces = _pattern().findall

    def pretokens(self, text: str) -> list[str]:
        """The pre-tokens of ``text`` in order."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text]
        if self._cut is None or not self._has_special(text):
            return self._pieces(text)
        return [p for part in self._cut.split(text) for p in ([part] if part in self.special else self._pieces(part))]

    def parts(self, text: str) -> list[str]:
        """Parts of one or more whole pre-tokens each, found much faster: a blank before a word begins one."""
        if "\0" in text or self._has_special(text) or _LOOSE_BLANK.search(text):
            return self.pretokens(text)
        return text.replace(" ", "\0 ").split("\0")

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
