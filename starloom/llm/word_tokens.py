"""Token ids of whole texts from a tokenizers file, each distinct word encoded once."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.token_counts import byte_symbols

# Distinct words remembered in one Python worker, about 210 MB; then the half used least is forgotten.
MOST_WORDS = 1_000_000
MOST_LETTER_RUNS = 1 << 17
# Most words are Latin letters, with a run of these marks behind them or none. Letters
# and marks are cut apart anyway, so each is looked up on its own.
MARKS = b".,;:!?#$%&*"
LATIN_LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")


class KnownWords(dict):
    """Numbers words from 0 as they are first looked up, and keeps the ids of all in a row."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.ids = array("H" if tokenizer.get_vocab_size() <= 1 << 16 else "I")
        self.ends = array("q", [0])
        self.uses = np.zeros(1 << 16, np.int64)  # with room for words to come
        symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.symbols = {byte: symbols[byte] for byte in range(256)}
        self.part = lru_cache(MOST_LETTER_RUNS)(self._encode_part)

    def __missing__(self, word: bytes) -> int:
        letters = word.rstrip(MARKS)
        if letters.isalpha() or LATIN_LETTERS.fullmatch(letters):
            self.ids.frombytes(self.part(letters.decode().lower()))
            if len(letters) < len(word):
                self.ids.frombytes(self.part(word[len(letters):].decode()))
        else:
            self.ids.extend(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        self[word] = number = len(self)
        return number

    def _encode_part(self, part: str) -> bytes:
        """Ids of lower-case letters or of marks, as `ids` holds them: nothing to normalise or split, so the model alone decides."""
        text = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
        return array(self.ids.typecode, [token.id for token in self.model.tokenize(text)]).tobytes()

    def count(self, numbers: np.ndarray) -> None:
        if len(self) > len(self.uses):
            self.uses = np.concatenate([self.uses, np.zeros(len(self), np.int64)])
        np.add.at(self.uses, numbers, 1)

    def most_used(self) -> KnownWords:
        """The half of the words that was used most, numbered anew."""
        kept = np.sort(np.argsort(-self.uses[: len(self)], kind="stable")[: len(self) // 2])
        ids, ends, words = np.array(self.ids), np.array(self.ends), list(self)
        new = KnownWords(self.tokenizer)
        for number in kept.tolist():
            new.ids.extend(ids[ends[number] : ends[number + 1]].tolist())
            new.ends.append(len(new.ids))
            new[words[number]] = len(new)
        new.uses = self.uses[kept]
        return new


class WordTokenizer:
    """Encodes UTF-8 texts as `Tokenizer.encode(text, add_special_tokens=False)` does.

    It suits tokenizers with a byte-level vocabulary that lower-case texts, cut
    letters, marks and white space apart, and treat every word alike wherever
    it stands, so that a text's ids are those of its words in a row. Words are
    cut at ASCII white space and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = KnownWords(self.tokenizer)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > MOST_WORDS:
            self.known = self.known.most_used()
        words = [text.split() for text in texts]
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
        self.known.count(numbers)
        known_ids, known_ends = np.asarray(self.known.ids), np.asarray(self.known.ends)  # not copied
        starts, lengths = known_ends[numbers], known_ends[numbers + 1] - known_ends[numbers]
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)
        text_ends = np.concatenate([[0], ends])[np.cumsum(n_words)]
        return known_ids[places], np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for a file."""
    return WordTokenizer(path)
