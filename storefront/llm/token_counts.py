"""Exact token counts of a word-level BPE vocabulary at every prefix.

For a word, dynamic programming over its prefixes finds the token that each prefix's
encoding ends in: the one token that ends there and that merging leaves apart from the
last token of the prefix before it.  The count of a prefix is then one more than that of
the prefix before its last token.  One table answers how many tokens any prefix has, so a
text is counted, checked against a limit and cut to a budget without encoding it again.

Counts equal those of the ``tokenizers`` library without added special tokens; a string
of a special token inside a text counts as that one token.  Null and empty texts have no
tokens.  Other columns are kept unless they have the name of an output column.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame

from storefront.llm.batches import map_column, read_bytes
from storefront.llm.words import WordSplitter, chunks_of

WORD_END = "</w>"

# Words, chunks and token pairs that a Python worker remembers.
MEMORY_ENTRIES = 1_000_000


class PrefixCounter(dict):
    """Chunk of text without ASCII spaces or line breaks to its number of tokens."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        model = json.loads(vocabulary)["model"]
        self.vocab = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank
                      for rank, m in enumerate(model["merges"])}
        self.longest = max(map(len, self.vocab))
        # Lengths of the tokens that end in the same one or two letters, the longest first.
        sizes: dict[tuple[str, bool], set[int]] = defaultdict(lambda: {1})
        for token in self.vocab:
            letters = token.removesuffix(WORD_END)
            sizes[letters[-2:], letters != token].add(len(letters))
        self.sizes = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}
        self.splitter = WordSplitter(vocabulary)
        self.words: dict[str, int] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def __missing__(self, chunk: str) -> int:
        special = self.splitter.special
        count = len(special.findall(chunk)) + sum(
            self.count_word(word) for part in special.split(chunk) for word in self.splitter.spelt(part))
        if len(self) >= MEMORY_ENTRIES:
            self.clear()
        self[chunk] = count
        return count

    def count_word(self, word: str) -> int:
        """Tokens of a word, given in the letters of the vocabulary."""
        count = self.words.get(word)
        if count is None:
            if len(self.words) >= MEMORY_ENTRIES:
                self.words.clear()
            count = self.words[word] = self.close(word, len(word), *self.prefixes(word))
        return count

    def prefixes(self, word: str) -> tuple[list[str], list[int]]:
        """For each length, the last token of that prefix of a word that goes on, and the
        number of its tokens."""
        vocab, apart, longest, sizes = self.vocab, self.apart, self.longest, self.sizes
        lasts, counts = [""], [0]
        for end in range(1, len(word)):
            if end <= longest and (token := word[:end]) in vocab:
                lasts.append(token)
                counts.append(1)
                continue
            for size in sizes.get((word[end - 2:end], False), (1,)):
                if (start := end - size) > 0 and (token := word[start:end]) in vocab:
                    pair = lasts[start], token
                    if apart[pair] if pair in apart else self.stay_apart(pair):
                        lasts.append(token)
                        counts.append(counts[start] + 1)
                        break
        return lasts, counts

    def close(self, word: str, end: int, lasts: list[str], counts: list[int]) -> int:
        """Tokens of a word that ends after ``end`` letters of ``word``."""
        vocab, apart = self.vocab, self.apart
        if end <= self.longest and word[:end] + WORD_END in vocab:
            return 1
        for size in self.sizes.get((word[end - 2:end], True), (1,)):
            if (start := end - size) > 0 and (token := word[start:end] + WORD_END) in vocab:
                pair = lasts[start], token
                if apart[pair] if pair in apart else self.stay_apart(pair):
                    return counts[start] + 1
        raise ValueError(f"no token ends {word[:end]!r}")

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two adjacent tokens gives these two again."""
        left, right = pair
        ended = right.endswith(WORD_END) and right != WORD_END
        parts = [*left, *(right[:-len(WORD_END)] if ended else right)]
        if ended:
            parts[-1] += WORD_END
        rank_of = self.ranks.get
        while len(parts) > 1:
            rank, i = min((rank_of(p, 1 << 30), i)
                          for i, p in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(self.apart) >= MEMORY_ENTRIES:
            self.apart.clear()
        self.apart[pair] = found = parts == [left, right]
        return found

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of ``text``, and how many of its first characters fit into ``budget``.

        Letters and combining marks that stand apart, though one character could hold both,
        may be cut asunder and then take more tokens."""
        chunks = chunks_of(text)
        counts = list(map(self.__getitem__, chunks))
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        sums = list(accumulate(counts))
        full = bisect_right(sums, budget)
        start = sum(map(len, chunks[:full])) + full
        return total, start + self.fit(chunks[full], budget - (sums[full - 1] if full else 0))

    def fit(self, chunk: str, budget: int) -> int:
        """How many of the first characters of ``chunk``, which has more tokens, fit: whole
        words and special tokens, and the longest fitting prefix of the word after them."""
        at = 0
        for special in [*self.splitter.special.finditer(chunk), None]:
            part = chunk[at:special.start() if special else len(chunk)]
            for word, start, end in self.splitter.placed(part):
                count = self.count_word(word)
                if count > budget:
                    return at + start + self.fit_word(word, part[start:end], budget)
                budget -= count
            if budget == 0 or not special:
                return at + len(part)
            budget -= 1
            at = special.end()
        return at

    def fit_word(self, word: str, characters: str, budget: int) -> int:
        """How many of a word's first characters have at most ``budget`` tokens.  A word whose
        characters combine with each other isn't cut."""
        letters = ["".join(self.splitter.spelt(c)) for c in characters[:budget * self.longest]]
        if not word.startswith("".join(letters)):
            return 0
        lasts, counts = self.prefixes(word[:sum(map(len, letters)) + 1])
        ends = enumerate(accumulate(map(len, letters)), 1)
        return max((i for i, end in ends if self.close(word, end, lasts, counts) <= budget), default=0)


def count_tokens(df: DataFrame, vocabulary_path: str, limit: int, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and
    ``fitting_chars``, how many of the text's first characters ``limit`` tokens cover."""
    shared = df.sparkSession.sparkContext.broadcast(read_bytes(vocabulary_path))

    def worker() -> Callable[[str], tuple[int, bool, int]]:
        counter = PrefixCounter(shared.value)

        def measure(value: str) -> tuple[int, bool, int]:
            tokens, characters = counter.measure(value, limit)
            return tokens, tokens > limit, characters
        return measure

    return map_column(df, text, "n_tokens long, over_limit boolean, fitting_chars long", worker,
                      key=("count", vocabulary_path, limit))
