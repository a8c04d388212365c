"""Toxicity of texts by a small recurrent network.

Every word enters with what its characters and the word itself say: how much
more often toxic documents of the training sample hold it, or runs of its
characters. A gated recurrent network reads windows of words in both directions,
attention pools its states into one score per window, and a text is as toxic as
its most toxic window. All of it is numpy; Spark spreads the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches, slices_by_bytes

# Labelled documents to learn from at most, and how long each may be (bytes).
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 50_000
SEED = 13
# Words per window; each window starts half a window after the one before.
WINDOW, STRIDE = 16, 8
UNITS = 8
GRAM_BUCKETS = 1 << 14
# Unseen evidence counts like this many documents of average toxicity.
PRIOR_DOCUMENTS = 4.0
N_INPUTS = 4
STEPS, BATCH, RATE = 500, 256, 0.01
# Pulls weights towards zero, which keeps small samples from being learnt by heart.
DECAY = 0.1
# Windows of a document that training looks at: those with most evidence, and others at random.
TOP_WINDOWS, RANDOM_WINDOWS = 3, 3
MOST_WORDS = 400_000
SLICE_BYTES = 1 << 18
# ASCII letters in lower case; other ASCII characters except digits part words.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def grams_of(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of four characters in words with a space on each side, and the word each run is from."""
    row = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    if len(row) < 4:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    space = row == 32
    inside = ~(space[1:-2] | space[2:-1])
    codes = ((row[:-3] * 257 + row[1:-2]) * 257 + row[2:-1]) * 257 + row[3:]
    owners = np.cumsum(space)[1:-2] - 1
    return (codes * 0x9E3779B1 >> 16)[inside] % GRAM_BUCKETS, owners[inside]


@dataclass
class Evidence:
    """How many toxic and clean sample documents hold each word and character run."""

    share: float
    words: dict[bytes, int]
    word_counts: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, documents: list[list[bytes]], toxic: np.ndarray) -> Evidence:
        counts = [Counter(), Counter()]
        grams = np.zeros((2, GRAM_BUCKETS))
        for words, label in zip(documents, toxic.tolist()):
            distinct = list(set(words))
            counts[label].update(distinct)
            grams[label, np.unique(grams_of(distinct)[0])] += 1
        repeated = [w for w in counts[0].keys() | counts[1].keys() if counts[0][w] + counts[1][w] > 1]
        table = np.array([[c[w] for w in repeated] for c in counts], float).reshape(2, -1)
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return cls(float(share), {w: i for i, w in enumerate(repeated)}, table, grams)

    def _weigh(self, counts: np.ndarray, own: int | None) -> np.ndarray:
        """Log odds of toxicity against the average. `own` is the label of a sample
        document that reads its own words: it doesn't count as evidence for itself."""
        clean, toxic = counts
        clean, toxic = np.maximum(clean - (own == 0), 0), np.maximum(toxic - (own == 1), 0)
        odds = (toxic + PRIOR_DOCUMENTS * self.share) / (clean + PRIOR_DOCUMENTS * (1 - self.share))
        return np.log(odds * (1 - self.share) / self.share)

    def inputs(self, words: Sequence[bytes], own: int | None = None) -> np.ndarray:
        """The network's inputs for each word: its weight, whether it is known, and the highest and mean weight of its runs."""
        out = np.zeros((len(words), N_INPUTS), np.float32)
        places = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        known = places >= 0
        out[known, 0] = self._weigh(self.word_counts, own)[places[known]]
        out[known, 1] = 1
        buckets, owners = grams_of(words)
        if len(owners):
            weights = self._weigh(self.gram_counts, own)[buckets]
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            out[owners[first], 2] = np.maximum.reduceat(weights, first)
            out[owners[first], 3] = np.add.reduceat(weights, first) / np.diff(first, append=len(owners))
        return out


def window_places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of so many words, which lie in a row: the places
    of each window's words, which of them exist, and the text of each window. Every
    text has a window, an empty text an empty one."""
    n_windows = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(lengths)), n_windows)
    number = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    ends = np.cumsum(lengths)
    places = (ends - lengths)[text, None] + number[:, None] * STRIDE + np.arange(WINDOW)
    exists = places < ends[text, None]
    return np.where(exists, places, 0), exists, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GatedNetwork:
    """Gated recurrent units in both directions with attention over their states.

    Arrays with a first axis of two hold one part per direction. The three gate
    blocks are update, reset and candidate, in this order.
    """

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def random(cls, rng: np.random.Generator) -> GatedNetwork:
        shapes = {
            "input": (2, N_INPUTS, 3 * UNITS), "bias": (2, 1, 3 * UNITS), "state": (2, UNITS, 3 * UNITS),
            "attention": (2 * UNITS, UNITS), "focus": (UNITS,), "output": (2 * UNITS,), "offset": (1,),
        }
        return cls({k: (rng.standard_normal(s) * 0.3 * (k not in ("bias", "offset"))).astype(np.float32) for k, s in shapes.items()})

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions: word, direction, gate."""
        return (inputs @ self.weights["input"] + self.weights["bias"]).transpose(1, 0, 2)

    def run(self, gates: np.ndarray, exists: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, ...]:
        """Score of each window. `gates` is (position, direction, window, gate); a missing
        word leaves the state as it is. `steps` collects what learning needs."""
        w, n = self.weights, exists.shape[0]
        state = np.zeros((2, n, UNITS), np.float32)
        states = np.empty((WINDOW, n, 2 * UNITS), np.float32)
        there = np.stack([exists.T, exists.T[::-1]], axis=1)[..., None]
        for t in range(WINDOW):
            x = np.stack([gates[t, 0], gates[WINDOW - 1 - t, 1]])
            back = state @ w["state"]
            both = sigmoid(x[..., : 2 * UNITS] + back[..., : 2 * UNITS])
            update, reset = both[..., :UNITS], both[..., UNITS:]
            candidate = np.tanh(x[..., 2 * UNITS :] + reset * back[..., 2 * UNITS :])
            after = np.where(there[t], candidate + update * (state - candidate), state)
            if steps is not None:
                steps.append((state, back, update, reset, candidate, there[t]))
            state = after
            states[t, :, :UNITS] = state[0]
            states[WINDOW - 1 - t, :, UNITS:] = state[1]
        hidden = np.tanh(states @ w["attention"])
        focus = np.where(exists.T, hidden @ w["focus"], -30)
        focus = np.exp(focus - focus.max(axis=0))
        focus = np.where(exists.T, focus / focus.sum(axis=0), 0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return sigmoid(pooled @ w["output"] + w["offset"]), states, hidden, focus, pooled

    def gradients(self, inputs: np.ndarray, exists: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows with `inputs` (window, position, input)."""
        w, n, steps = self.weights, len(labels), []
        by_place = inputs.transpose(1, 0, 2)
        gates = by_place[:, None] @ w["input"] + w["bias"]
        scores, states, hidden, focus, pooled = self.run(gates, exists, steps)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        slope = (scores - labels) / n
        out["output"], out["offset"] = pooled.T @ slope, slope.sum(keepdims=True)
        to_pooled = slope[:, None] * w["output"]
        to_states = focus[..., None] * to_pooled
        to_focus = np.einsum("tnh,nh->tn", states, to_pooled)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        out["focus"] = np.einsum("tn,tnk->k", to_focus, hidden)
        to_hidden = to_focus[..., None] * w["focus"] * (1 - hidden**2)
        out["attention"] = np.einsum("tnh,tnk->hk", states, to_hidden)
        to_states = to_states + to_hidden @ w["attention"].T
        carried = np.zeros((2, n, UNITS), np.float32)
        for t in reversed(range(WINDOW)):
            state, back, update, reset, candidate, there = steps[t]
            carried = carried + np.stack([to_states[t, :, :UNITS], to_states[WINDOW - 1 - t, :, UNITS:]])
            new = np.where(there, carried, 0)
            to_candidate = new * (1 - update) * (1 - candidate**2)
            to_update = new * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * back[..., 2 * UNITS :] * reset * (1 - reset)
            to_back = np.concatenate([to_update, to_reset, to_candidate * reset], axis=2)
            to_gates = np.concatenate([to_update, to_reset, to_candidate], axis=2)
            x = np.stack([by_place[t], by_place[WINDOW - 1 - t]])
            out["input"] += x.transpose(0, 2, 1) @ to_gates
            out["bias"] += to_gates.sum(axis=1, keepdims=True)
            out["state"] += state.transpose(0, 2, 1) @ to_back
            carried = np.where(there, new * update, carried) + to_back @ w["state"].transpose(0, 2, 1)
        return out

    def learn(self, inputs: np.ndarray, exists: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam over random batches, at a rate that falls to zero."""
        means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            rows = rng.integers(0, len(labels), BATCH)
            for k, slope in self.gradients(inputs[rows], exists[rows], labels[rows]).items():
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                move = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - RATE * (1 - step / (STEPS + 1)) * (move + DECAY * self.weights[k])).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: GatedNetwork

    @classmethod
    def learnt_from(cls, texts: list[bytes | None], toxic: list[int]) -> ToxicityModel:
        """A model for texts labelled 0 or 1. Of a toxic text only the window with most
        evidence counts as toxic; where the others stand is not known."""
        rng = np.random.default_rng(SEED)
        labels = np.array(toxic, np.int64)
        documents = [words_of(text) for text in texts]
        evidence = Evidence.of(documents, labels)
        network = GatedNetwork.random(rng)
        rows = []
        for words, label in zip(documents, toxic):
            inputs = evidence.inputs(words, own=label)
            places, exists, _ = window_places(np.array([len(words)]))
            if not len(words):
                continue
            windows = np.where(exists[..., None], inputs[places], 0)
            most = np.argsort(-windows[..., 0].max(axis=1) - windows[..., 2].max(axis=1), kind="stable")
            some = most[:1] if label else np.union1d(most[:TOP_WINDOWS], rng.integers(0, len(most), RANDOM_WINDOWS))
            rows += [(windows[i], exists[i], label) for i in some]
        if rows:
            # Nothing speaks for the toxicity of an empty window.
            rows += [(np.zeros((WINDOW, N_INPUTS), np.float32), np.zeros(WINDOW, bool), 0)] * (len(rows) // 50 + 1)
            network.learn(*(np.stack(part) for part in zip(*rows)), rng)
        return cls(evidence, network)


class TextScorer:
    """Scores texts in one Python process; what a word adds to the gates is worked out once."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.gates = np.zeros((0, 2, 3 * UNITS), np.float32)

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self.known) > MOST_WORDS:
            self.forget()
        words = [words_of(text) for text in texts]
        if new := list(set(chain.from_iterable(words)) - self.known.keys()):
            added = self.model.network.project(self.model.evidence.inputs(new))
            self.gates = np.concatenate([self.gates, added])
            self.known.update(zip(new, range(len(self.known), len(self.gates))))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        places, exists, text = window_places(lengths)
        scores = np.zeros(len(texts))
        for at in range(0, len(text), 2048):
            part = slice(at, at + 2048)
            if len(numbers):
                gates = self.gates[numbers[places[part].T]].transpose(0, 2, 1, 3)
            else:
                gates = np.zeros((WINDOW, 2, len(text[part]), 3 * UNITS), np.float32)
            np.maximum.at(scores, text[part], self.model.network.run(gates, exists[part])[0])
        return scores


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        most_documents: int = SAMPLE_DOCUMENTS, most_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Learn from rows of `texts` that `labels` marks 0 or 1.

    No more than `most_documents` labelled ids are taken, chosen by a hash, and texts
    of more than `most_bytes` bytes are left out, so the sample fits the driver.
    Rows with a null id or label are left out too. Without any label every text
    scores alike.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marked = marked.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    chosen = marked.join(rows.select("id"), "id", "left_semi").orderBy(F.xxhash64(F.lit(SEED), "id"), "label").limit(most_documents)
    short = rows.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
    # The chosen labels are no more than `most_documents` rows.
    sample = short.join(F.broadcast(chosen), "id").select("id", "text", "label").limit(2 * most_documents).collect()
    sample.sort(key=lambda row: (row.id, row.label, row.text or b""))
    return ToxicityModel.learnt_from([row.text for row in sample], [row.label for row in sample])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """How toxic a text's most toxic window is, 0 to 1. Null and empty texts score as an empty window."""
    scorers: list[TextScorer] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not scorers:
            scorers.append(TextScorer(model))
        values = [text or b"" for text in texts]
        parts = [scorers[0](values[part]) for part in slices_by_bytes(values, SLICE_BYTES)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text.cast("binary"))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the `toxicity` of every whole text, a column of that name replaced."""
    return in_small_batches(docs).withColumn("toxicity", toxicity_score(model, F.col(text_col)))
