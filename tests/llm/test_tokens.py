import json
import os

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import SumOfSquaresPacker, pack_documents
from starloom.llm.token_counts import END, LongestMatchCounter, TextCounter, count_tokens
from starloom.llm import token_files
from starloom.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from starloom.llm.word_tokens import WordTokenizer, word_tokenizer
from starloom.session import fresh_path

TEXTS = [
    None, "", " \n\t", "Plain words, and MORE words.", "Çé ΑΣ Σ e\u0301 \u0301x İstanbul", "a\x1cb\u00a0c\u2003d\x85e",
    "it's they're 'tis 1234 ½ $$$ <|endoftext|> x<|startoftext|>y", "日本語 テキスト 🎉🎉", "word " * 5_000, "word " * 5_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(path):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.fixture
def docs(spark):
    rows = [(None if i == 3 else 100 - i, text, 7, b"x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids binary")


def test_word_by_word_equals_whole_text(path, expected):
    ids, lengths = WordTokenizer(path).encode([(t or "").encode() for t in TEXTS])
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_words_before_runs_of_marks_need_no_whole_tokenizer(path):
    text = "Tents$$$ boots.,%%% caf\u00e9!!"
    wanted = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    tokenizer = WordTokenizer(path)
    tokenizer.known.tokenizer = None
    assert tokenizer.encode([text.encode()])[0].tolist() == wanted


@pytest.mark.parametrize("n", [0, 1, 3, 4, 1001])
def test_ranks_round_trip(n):
    ranks = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64) >> np.arange(n, dtype=np.uint64) % 33
    assert decode_ranks(*encode_ranks(ranks), n).tolist() == ranks.tolist()


def test_token_files_round_trip(spark, docs, path, expected):
    for given, texts in ((docs, expected), (docs.limit(0), [])):
        write_token_files(given, folder := fresh_path(spark, "tokens"), path, 2)
        found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        wanted = [expected[3], *reversed([t for i, t in enumerate(texts) if i != 3])] if texts else []
        assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [[*ids, 2] for ids in wanted]
        assert [r.start for r in found] == [sum(len(x) + 1 for x in wanted[:i]) for i in range(len(wanted))]


def test_packing_keeps_every_id_and_leaves_no_gap(docs, path, expected):
    found = pack_documents(docs, path, 0, 64).collect()
    by_doc, by_sequence = {}, {}
    for row in found:
        by_doc.setdefault(row.id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    joined = {i: [x for _, part in sorted(parts) for x in part] for i, parts in by_doc.items()}
    assert joined == {None if i == 3 else 100 - i: [*ids, 0] for i, ids in enumerate(expected)}
    for places in by_sequence.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert pack_documents(docs.limit(0), path, 0, 64).count() == 0


def test_packer_minimises_the_sum_of_squares():
    packer, rooms = SumOfSquaresPacker(20), []
    for length in np.random.default_rng(4).integers(1, 21, 400).tolist():
        def total(rooms):
            return sum(rooms.count(r) ** 2 for r in range(1, 20))
        options = [sorted(rooms[:i] + rooms[i + 1 :] + [r - length]) for i, r in enumerate(rooms) if r >= length] + [rooms + [20 - length]]
        least = min(map(total, options))
        _, offset = packer.place(length)
        if offset:
            rooms.remove(20 - offset)
        rooms.append(20 - offset - length)
        assert total(rooms) == least
        rooms = [r for r in rooms if r]


def greedy(pieces, word):
    count = 0
    while word:
        size = max((n for n in range(1, len(word) + 1) if word[:n] in pieces), default=0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_longest_match_counts():
    random = np.random.default_rng(5)
    for closed in (True, False):
        pieces = {tuple(random.integers(97, 100, random.integers(1, 6)).tolist()) for _ in range(25)}
        pieces |= {(*p, END) for p in list(pieces)[:12]} | ({(c,) for c in (97, 98, 99)} | {(END,)} if closed else set())
        counter = LongestMatchCounter(pieces)
        for _ in range(500):
            word = random.integers(97, 100, random.integers(1, 14)).astype(np.uint8).tobytes()
            assert counter.count(word) == greedy(pieces, (*word, END))


def test_token_counts_of_documents(docs, path):
    vocabulary = json.load(open(path, encoding="utf-8"))["model"]["vocab"]
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    def longest(word):
        n = 0
        while word:
            size = max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary and (k < len(word) - 3 or k == len(word)))
            word, n = word[size:], n + 1
        return n
    assert counts[100] == counts[99] == counts[98] == 0
    assert counts[None] == sum(longest(w + "</w>") for w in ["plain", "words", ",", "and", "more", "words", "."])
    assert counts[92] == 5_000 * longest("word</w>")


def test_wide_spaces_and_split_accents_add_no_tokens(path):
    count = TextCounter(path)
    assert count("a\u00a0b\u3000\u2003c".encode()) == count(b"a b c")
    assert count("e\u0301te\u0301".encode()) == count("\u00e9t\u00e9".encode())


def test_counting_tokens_frees_the_remembered_words(path):
    word_tokenizer(path).encode([b"some words"])
    ids = np.array([3, 5, 3], "<u2").tobytes()
    counts = next(token_files.count_tokens([pd.DataFrame({"width": [2], "ids": [ids]})]))
    assert dict(zip(counts["token_id"], counts["times"])) == {3: 2, 5: 1}
    assert word_tokenizer.cache_info().currsize == 0
