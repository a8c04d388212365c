import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.token_alignment import align_tokenizers
from starloom.llm.token_counts import byte_symbols
from starloom.session import fresh_path

# Made up for the test: odd spacing, scripts, a special token's name, characters that a tokenizer changes.
TEXTS = [
    None, "", " ", "Plain words, plain words.", "  two  spaces \n and\ttabs \n\nlines ", "naïve Ωmega 日本語 🎉 é  x",
    "x<|endoftext|>y </s> <unk> <0x41>", "a ▁ mark", "it's they're 12345 $$$", "word " * 3_000, "word " * 3_000,
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def spans(paths):
    """(id, start, end) of the tokens of both sides for each text, from whole texts."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    symbols = byte_symbols()

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def placed(ids, sizes):
        ends = np.cumsum(sizes).tolist()
        return list(zip(ids, [0, *ends], ends))

    out = []
    for text in TEXTS:
        raw = f" {text or ''}".encode()
        a_ids, b_ids = a.encode(raw.decode(), add_special_tokens=False).ids, b.encode(text or "")
        a_parts = [bytes(symbols[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [b_bytes(i) for i in b_ids]
        whole = text and b"".join(a_parts) == raw == b"".join(b_parts)
        out.append((placed(a_ids, list(map(len, a_parts))), placed(b_ids, list(map(len, b_parts)))) if whole else ([], []))
    assert sum(not a for a, _ in out) == 3
    return out


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 7, b"x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links int, id binary")


def groups_of(a, b):
    common = sorted({end for *_, end in a} & {end for *_, end in b})
    return [[[t for t in side if start < t[2] <= end] for side in (a, b)] for start, end in zip([0, *common], common)]


def links_of(a, b, kind):
    if kind == "groups":
        return Counter((x[0], y[0]) for left, right in groups_of(a, b) for x in left for y in right)
    return Counter((x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2] and (kind == "overlaps" or x[2] == y[2]))


@pytest.mark.parametrize("kind", ["ends", "overlaps", "groups"])
def test_links_equal_compared_byte_ranges(docs, paths, spans, kind):
    for row in align_tokenizers(docs.where("doc_id < 9"), *paths, kind).collect():
        a, b = spans[row.id]
        found = Counter((x // 32_000, x % 32_000) for x in np.frombuffer(row.links, "<u8").tolist())
        assert found == links_of(a, b, kind)
        assert np.frombuffer(row.a_ids, "<u4").tolist() == [t[0] for t in a]
        assert np.frombuffer(row.b_counts, "<u4").tolist() == [len(right) for _, right in groups_of(a, b)]


def test_digest_of_documents(spark, docs, spans):
    docs.write.parquet(f"{(folder := fresh_path(spark, 'aligned'))}/documents.parquet")
    counts = sum((Counter({(x[0], y[0]): 1 for x, y in [(left[-1], right[-1])]}) for a, b in spans for left, right in groups_of(a, b)), Counter())
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    rows = queries.tokenizer_alignment(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        a, b = spans[row.doc_id]
        groups = groups_of(a, b)
        linked = [(left[-1][0], right[-1][0]) for left, right in groups]
        text = ";".join("|".join(",".join(str(t[0]) for t in side) for side in group) for group in groups)
        assert tuple(row)[1:] == (
            len(a), len(b), len(groups), len(linked), sum(counts[x] == best[x[1]] for x in linked), sum(counts[x] for x in linked),
            hashlib.sha256(text.encode()).hexdigest() if a else "",
        )


def test_no_documents(spark, docs):
    docs.limit(0).write.parquet(f"{(folder := fresh_path(spark, 'aligned'))}/documents.parquet")
    assert queries.tokenizer_alignment(spark, folder).count() == 0
