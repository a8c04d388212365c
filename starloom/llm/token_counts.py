"""Token counts under greedy longest-match word pieces, in linear time.

A trie of the vocabulary gets failure links as in string matching: where no
longer piece fits, the link leads to the node for what remains once the longest
pieces are taken off the front. How many pieces that takes is stored with the
link, so a word is counted in one pass over its characters and no piece is built.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches

WORD_END = "</w>"
# The tokenizer file's own pattern. Words still hold white space beyond ASCII, which is no token.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Distinct words remembered in one Python worker before it starts anew.
MOST_WORDS = 500_000
END, WIDTH, NOWHERE = 256, 257, -1


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, the rest in order from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class LongestMatchCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    `pieces` are sequences of symbols: bytes, and END at the end of a word. A
    word that can't be cut up counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.edges: dict[int, int] = {}
        whole, parents = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for symbol in piece:
                after = self.edges.get(node * WIDTH + symbol)
                if after is None:
                    after = self.edges[node * WIDTH + symbol] = len(parents)
                    parents.append((node, symbol))
                node = after
            whole[node] = node != 0
        self.link, self.popped = [NOWHERE] * len(parents), [0] * len(parents)
        level = [0]
        children: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            children.setdefault(parent, []).append(node)
        while level:
            level = [child for node in level for child in children.get(node, ())]
            for node in level:
                parent, symbol = parents[node]
                if whole.get(node):
                    self.link[node], self.popped[node] = 0, 1
                else:
                    self.link[node], self.popped[node] = self._follow(self.link[parent], symbol, self.popped[parent])

    def _follow(self, node: int, symbol: int, popped: int) -> tuple[int, int]:
        """The node after `symbol`, over as many links as needed, and the pieces popped."""
        while node != NOWHERE:
            after = self.edges.get(node * WIDTH + symbol)
            if after is not None:
                return after, popped
            popped += self.popped[node]
            node = self.link[node]
        return NOWHERE, 0

    def count(self, word: bytes) -> int:
        node, popped = 0, 0
        for symbol in (*word, END):
            node, popped = self._follow(node, symbol, popped)
            if node == NOWHERE:
                return 1
        while node:
            popped += self.popped[node]
            node = self.link[node]
            if node == NOWHERE:
                return 1
        return popped


class TextCounter:
    """Token counts of whole texts with the vocabulary of a tokenizers file whose
    words are byte-level, lower-case and end in `</w>`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = byte_symbols()
        self.counter = LongestMatchCounter(
            (*(byte_of[c] for c in token.removesuffix(WORD_END)), *([END] if token.endswith(WORD_END) else []))
            for token in vocabulary
            if not token.startswith("<|")
        )
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes | None) -> int:
        words = (text or b"").split()
        counts = list(map(self.known.get, words))
        if None in counts:
            if len(self.known) > MOST_WORDS:
                self.known = {}
            counts = [self._count(word) for word in words]
        return sum(counts)

    def _count(self, word: bytes) -> int:
        if (found := self.known.get(word)) is None:
            parts = PARTS.findall(unicodedata.normalize("NFC", word.decode()).lower())
            found = self.known[word] = sum(self.counter.count(part.encode()) for part in parts)
        return found


@lru_cache(maxsize=1)
def text_counter(path: str) -> TextCounter:
    """The counter of this Python process for a tokenizer file."""
    return TextCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `n_tokens` of every row; a null or blank text has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = text_counter(tokenizer_path)
        return pd.Series([counter(text) for text in texts], dtype="int64")

    return in_small_batches(docs).select(id_col, count(F.col(text_col).cast("binary")).alias("n_tokens"))
