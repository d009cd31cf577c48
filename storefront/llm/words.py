"""Words of a text as the normaliser and splitter of a vocabulary file define them."""

from __future__ import annotations

import json
import re

from tokenizers import PreTokenizedString, Tokenizer

# Latin letters, digits and signs.  Parts of these alone are split by the same expression
# in Python, which is faster; the library splits all others.
LATIN = "".join(map(chr, (*range(0x21, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x180))))


class WordSplitter:
    """Cuts text at special tokens and into words, spelt in the letters of the vocabulary:
    one for each byte."""

    def __init__(self, vocabulary: bytes) -> None:
        spec = json.loads(vocabulary)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.latin = re.compile(f"[{re.escape(LATIN)}]*").fullmatch
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile(pattern.replace(r"\p{L}", "".join(filter(str.isalpha, LATIN)))
                                .replace(r"\p{N}", "".join(filter(str.isnumeric, LATIN)))).findall
        self.spelling = str.maketrans({c: "".join(self._spelt(c)) for c in LATIN})

    def spelt(self, part: str) -> list[str]:
        """The words of a part without special tokens."""
        if self.latin(part):
            return [word.translate(self.spelling) for word in self.split(part.lower())]
        return self._spelt(part)

    def _spelt(self, part: str) -> list[str]:
        tokenizer = self.tokenizer
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(part))]

    def placed(self, part: str) -> list[tuple[str, int, int]]:
        """The same with the place of each word: its first character, and the one after it."""
        words = PreTokenizedString(part)
        words.normalize(self.tokenizer.normalizer.normalize)
        self.tokenizer.pre_tokenizer.pre_tokenize(words)
        return [(word, *place) for word, place, _ in words.get_splits("original", "char")]


def chunks_of(text: str) -> list[str]:
    """Parts of a text between spaces and line breaks, which no token crosses."""
    return text.replace("\n", " ").split(" ")
