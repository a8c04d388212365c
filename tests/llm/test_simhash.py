import random

import numpy as np
import pytest
import xxhash

from starloom.llm.simhash import drop_near_duplicates, near_components, simhash


def plain_simhash(text, width=4):
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "A b\tc", "Ä B c D e", "x y z " * 50, "no\u00a0break stays one word"])
def test_fingerprint(text):
    assert simhash(text.encode()) % (1 << 64) == plain_simhash(text)
    assert simhash(None) == 0


def test_very_long_text():
    text = " ".join(str(i % 977) for i in range(150_000))
    assert simhash(text.encode()) % (1 << 64) == plain_simhash(text)


def plain_components(rows, most_bits):
    names = [i for i, _ in rows]
    component = list(range(len(rows)))
    bits = np.array([f for _, f in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= most_bits
    changed = True
    while changed:
        lowest = [min(component[j] for j in np.flatnonzero(near[i])) for i in range(len(rows))]
        changed, component = lowest != component, lowest
    return sorted(
        ((names[i], min((names[j] for j in range(len(rows)) if component[j] == component[i] and names[j] is not None), default=None))
         for i in range(len(rows))),
        key=repr,
    )


def test_components_match_all_pairs(spark):
    random.seed(1)
    rows = []
    for _ in range(60):
        word = random.getrandbits(64)
        for _ in range(random.choice([1, 1, 2, 9])):
            rows.append((len(rows), word - (1 << 63)))
            for _ in range(random.choice([0, 2, 4, 5])):
                word ^= 1 << random.randrange(64)
    dense = random.getrandbits(63)
    rows += [(len(rows) + i, dense ^ (1 << i % 64) ^ (1 << i * 7 % 61)) for i in range(0, 62)]
    rows = [(i, f if f < 1 << 63 else f - (1 << 64)) for i, f in rows] + [(None, 5), (None, 7), (3, rows[0][1])]
    found = near_components(spark.createDataFrame(rows, "id long, fingerprint long"), 4)
    assert sorted(((r.id, r.component) for r in found.collect()), key=repr) == plain_components(rows, 4)


def test_one_document_of_each_group_stays(spark):
    text = "the same story told with very many words " * 30
    rows = [(5, text, 1), (3, text.upper(), 2), (9, "quite another text about other things", 3), (7, None, 4), (8, "", 5), (None, text, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
