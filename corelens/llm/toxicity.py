"""Toxicity scores from a small recurrent network over overlapping windows of words.

Each word enters as a learned vector of the word itself, if the vocabulary has it, plus
the mean of learned vectors of its character trigrams.  A gated recurrent network reads
a window in both directions, attention weighs its steps, and a logistic unit scores the
pooled state.  A long word, or a clause in a script without spaces, takes several steps.  A document scores as high as its highest window.  Everything is NumPy:
training in one task over a bounded sample, scoring inside the tasks that hold the
documents.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.llm import labelled
from corelens.llm.texts import Runs, Texts, cut_runs, hash_runs, lower_ascii, mix, read_texts, slices, spans, word_classes

WINDOW, STRIDE = 32, 16
TRIGRAM_BUCKETS, WORD_SIZE, HIDDEN = 4096, 8, 8
#: Bytes of text whose windows are scored at a time.
SLICE = 1 << 18
#: Windows that go through the network together.
BLOCK = 1024
#: Training texts of each label at most, and the score from which a text counts as toxic.
SAMPLE, TOXIC = 2000, 0.3
#: Bytes that never belong to a word here: controls, space and ASCII punctuation.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of a word that make one step, and how many of them the next step of a longer word reads again.
STEP, AGAIN = 24, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Words:
    """Distinct words of some texts, their trigram buckets, and the windows that hold them."""

    hashes: np.ndarray
    trigrams: np.ndarray
    trigram_word: np.ndarray
    windows: np.ndarray
    window_text: np.ndarray


@lru_cache(maxsize=1)
def _punctuation() -> np.ndarray:
    """Which characters of the basic plane are punctuation or spaces."""
    return np.array([unicodedata.category(chr(c))[0] in "PZ" for c in range(1 << 16)])


def _read_words(texts: Texts) -> Runs:
    """Stretches between ASCII breaks and punctuation of any script."""
    data, kind = texts.data, word_classes(BREAKS)[texts.data]
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0)):
        at = np.flatnonzero((data >= low) & (data < high))
        at = at[at + size <= len(data)]
        code = data[at].astype(np.int64) - low
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        at = at[_punctuation()[code]]
        for k in range(size):
            kind[at + k] = 0
    return cut_runs(texts, kind)


def _cut_long(data: np.ndarray, runs: Runs) -> Runs:
    """Overlapping steps of about ``STEP`` bytes that cover every word; they begin and end between characters."""
    n = np.maximum(1, -(-(runs.end - runs.start - AGAIN) // (STEP - AGAIN)))
    word = np.repeat(np.arange(len(runs)), n)
    start = runs.start[word] + (STEP - AGAIN) * (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n))
    end = np.minimum(start + STEP, runs.end[word])
    for _ in range(3):
        start = start - ((start > runs.start[word]) & (data[start] & 0xC0 == 0x80))
        end = end - ((end < runs.end[word]) & (data[np.minimum(end, len(data) - 1)] & 0xC0 == 0x80))
    return Runs(start, end, runs.text[word])


def read_windows(texts: Texts) -> Words:
    """Windows of word numbers, padded with -1; a text without words has none."""
    texts = Texts(lower_ascii()[texts.data], texts.offsets)
    runs = _cut_long(texts.data, _read_words(texts))
    hashes, first, word = np.unique(hash_runs(texts.data, runs), return_index=True, return_inverse=True)
    length = (runs.end - runs.start)[first] + 1
    owner = np.repeat(np.arange(len(first)), length)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    begin, size = runs.start[first][owner], length[owner] - 1
    padded = np.append(texts.data.astype(np.uint64), np.uint64(0))
    code = np.zeros(len(owner), np.uint64)
    for k in (-1, 0, 1):
        inside = (step + k >= 0) & (step + k < size)
        code = code * np.uint64(257) + np.where(inside, padded[np.where(inside, begin + step + k, len(texts.data))] + np.uint64(1), 0)
    trigrams = (mix(code) % np.uint64(TRIGRAM_BUCKETS)).astype(np.int64)

    words = np.bincount(runs.text, minlength=len(texts))
    n = np.where(words > 0, np.maximum(1, -(-(words - WINDOW) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(len(texts)), n)
    begin = (np.cumsum(words) - words)[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < np.cumsum(words)[text][:, None]
    windows = np.where(inside, word[np.minimum(at, max(len(word) - 1, 0))] if len(word) else -1, -1)
    return Words(hashes, trigrams, owner, windows.astype(np.int32), text)


def gather_windows(column: pa.Array) -> Words:
    """Windows of many texts, read slice by slice, with one numbering of words and texts."""
    parts, fresh, known, start = [], [], np.zeros(0, np.uint64), 0
    for part in slices(column, SLICE):
        words = read_windows(read_texts(part))
        new = ~np.isin(words.hashes, known)
        kept = new[words.trigram_word]
        fresh.append((words.hashes[new], words.trigrams[kept], np.bincount(words.trigram_word, minlength=len(new))[new]))
        known = np.union1d(known, words.hashes)
        parts.append((words.hashes, words.windows, words.window_text + start))
        start += len(part)
    if not parts:
        return read_windows(read_texts(column))
    hashes, trigrams, counts = (np.concatenate([f[k] for f in fresh]) for k in range(3))
    order, begin = np.argsort(hashes), np.cumsum(counts) - counts
    windows = [np.append(np.searchsorted(known, h), -1).astype(np.int32)[w] for h, w, _ in parts]
    return Words(known, trigrams[spans(begin[order], counts[order])], np.repeat(np.arange(len(known)), counts[order]),
                 np.concatenate(windows), np.concatenate([t for *_, t in parts]))


def _mean_by(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Mean of the rows of each owner; owners come in order and have a row each."""
    if not n:
        return np.zeros((0, values.shape[1]), np.float32)
    first = np.searchsorted(owner, np.arange(n))
    return np.add.reduceat(values, first, axis=0) / np.diff(np.append(first, len(owner)))[:, None].astype(np.float32)


def _sum_by(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each owner, in any order."""
    return np.stack([np.bincount(owner, column, n) for column in values.T], axis=1).astype(np.float32)


@dataclass
class ToxicityModel:
    """Weights of the network; ``vocabulary`` holds sorted word hashes, row 0 of ``word`` serves all others."""

    vocabulary: np.ndarray
    word: np.ndarray
    trigram: np.ndarray
    gates: np.ndarray
    back: np.ndarray
    bias: np.ndarray
    attend: np.ndarray
    context: np.ndarray
    out: np.ndarray
    prior: float = 0.0
    trained: bool = field(default=False)

    WEIGHTS = ("word", "trigram", "gates", "back", "bias", "attend", "context", "out")

    @classmethod
    def fresh(cls, vocabulary: np.ndarray, seed: int = 7) -> ToxicityModel:
        r, h = np.random.default_rng(seed), HIDDEN
        make = lambda *shape, scale=0.3: (r.standard_normal(shape) * scale).astype(np.float32)
        word = make(len(vocabulary) + 1, WORD_SIZE, scale=0.1)
        word[0] = 0
        return cls(vocabulary, word, make(TRIGRAM_BUCKETS, WORD_SIZE, scale=0.1), make(2, WORD_SIZE, 3 * h),
                   make(2, h, 3 * h), np.zeros((2, 3 * h), np.float32), make(2 * h, h), make(h), make(2 * h + 1))

    def word_rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def inputs(self, words: Words) -> np.ndarray:
        return self.word[self.word_rows(words.hashes)] + _mean_by(
            self.trigram[words.trigrams], words.trigram_word, len(words.hashes))

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Log-odds of each window, and with ``keep`` what the gradient needs."""
        h, n, steps = HIDDEN, len(windows), windows.shape[1]
        windows = windows.T
        present = (windows >= 0).astype(np.float32)[:, :, None]
        states, saved = np.zeros((steps, n, 2 * h), np.float32), []
        for way in (0, 1):
            table = np.vstack([inputs @ self.gates[way] + self.bias[way], np.zeros((1, 3 * h), np.float32)])
            state, trail = np.zeros((n, h), np.float32), []
            for t in (range(steps) if way == 0 else reversed(range(steps))):
                x, u = table[windows[t]], state @ self.back[way]
                gate = 1 / (1 + np.exp(-(x[:, :2 * h] + u[:, :2 * h])))
                update, reset = gate[:, :h] * present[t], gate[:, h:]
                new = np.tanh(x[:, 2 * h:] + reset * u[:, 2 * h:])
                if keep:
                    trail.append((t, state, gate, update, new, u[:, 2 * h:]))
                state = state + update * (new - state)
                states[t, :, way * h:(way + 1) * h] = state
            saved.append(trail)
        hidden = np.tanh(states @ self.attend)
        energy = np.where(present[:, :, 0] > 0, hidden @ self.context, -1e9)
        weight = np.exp(energy - energy.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        odds = pooled @ self.out[:-1] + self.out[-1]
        return (odds, (present, states, saved, hidden, weight, pooled)) if keep else odds

    def odds(self, words: Words) -> np.ndarray:
        """Log-odds of all windows, in blocks that stay in the processor's cache."""
        inputs = self.inputs(words)
        return np.concatenate([self.forward(inputs, words.windows[i:i + BLOCK]) for i in range(0, len(words.windows), BLOCK)])

    def gradient(self, inputs: np.ndarray, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss by every weight."""
        h = HIDDEN
        odds, (present, states, saved, hidden, weight, pooled) = self.forward(inputs, windows, keep=True)
        error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        grad = {k: np.zeros_like(getattr(self, k)) for k in self.WEIGHTS}
        grad["out"][:-1], grad["out"][-1] = pooled.T @ error, error.sum()
        d_pooled = error[:, None] * self.out[:-1]
        d_states = weight[:, :, None] * d_pooled
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_energy = weight * (d_weight - (weight * d_weight).sum(0))
        grad["context"] = np.einsum("tn,tnk->k", d_energy, hidden)
        d_hidden = d_energy[:, :, None] * self.context * (1 - hidden ** 2)
        grad["attend"] = np.einsum("tnh,tnk->hk", states, d_hidden)
        d_states += d_hidden @ self.attend.T
        at, d_words = windows.T, np.zeros((*windows.T.shape, WORD_SIZE), np.float32)
        for way in (0, 1):
            d_state = np.zeros((len(windows), h), np.float32)
            for t, before, gate, update, new, inner in reversed(saved[way]):
                d_state = d_state + d_states[t, :, way * h:(way + 1) * h]
                d_new = d_state * update * (1 - new ** 2)
                d_gate = np.hstack([d_state * (new - before) * present[t], d_new * inner]) * gate * (1 - gate)
                d_x = np.hstack([d_gate, d_new])
                d_u = np.hstack([d_gate, d_new * gate[:, h:]])
                grad["back"][way] += before.T @ d_u
                grad["bias"][way] += (d_x * present[t]).sum(0)
                grad["gates"][way] += (inputs[at[t]] * present[t]).T @ d_x
                d_words[t] += d_x @ self.gates[way].T
                d_state = d_state * (1 - update) + d_u @ self.back[way].T
        d_inputs = _sum_by(d_words.reshape(-1, WORD_SIZE), at.ravel() + 1, len(inputs) + 1)[1:]
        grad["word"] = _sum_by(d_inputs, self.word_rows(words.hashes), len(self.word))
        grad["word"][0] = 0
        per_word = np.bincount(words.trigram_word, minlength=len(words.hashes))[:, None]
        grad["trigram"] = _sum_by((d_inputs / per_word)[words.trigram_word], words.trigrams, TRIGRAM_BUCKETS)
        return grad


def _some(words: Words, windows: np.ndarray) -> tuple[Words, np.ndarray]:
    """Only the words of these windows, renumbered."""
    used = np.unique(windows[windows >= 0])
    number = np.full(len(words.hashes) + 1, -1, np.int32)
    number[used] = np.arange(len(used))
    kept = number[words.trigram_word] >= 0
    return Words(words.hashes[used], words.trigrams[kept], number[words.trigram_word[kept]], windows, words.window_text), number[windows]


def _texts_with(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many texts and how many toxic ones it stands in; some texts are read at a time."""
    n = len(words.hashes)
    docs, toxic = np.zeros(n, np.int64), np.zeros(n)
    cuts = np.unique(np.searchsorted(words.window_text, words.window_text[::BLOCK])) if len(words.windows) else np.zeros(0, int)
    for a, b in zip(cuts, np.append(cuts[1:], len(words.windows))):
        pairs = np.unique(words.windows[a:b] + (n + 1) * words.window_text[a:b, None].astype(np.int64))
        word, text = pairs % (n + 1), pairs // (n + 1)
        held = word < n
        docs += np.bincount(word[held], minlength=n)
        toxic += np.bincount(word[held], labels[text[held]], n)
    return docs, toxic


def train(texts: pa.Array, labels: np.ndarray, updates: int = 250, rate: float = 0.01, batch: int = 256,
          least_docs: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit the network on labelled texts whose toxic words may stand in any window.

    A toxic text takes part with one window: first the one whose words speak most for
    toxic texts, later the one that the network itself scores highest.  Other texts take
    part with their highest window and a random one.  Without texts of both labels the
    model gives every text the share of toxic ones.
    """
    labels = np.asarray(labels, np.float32)
    words = gather_windows(texts)
    docs, toxic = _texts_with(words, labels)
    model = ToxicityModel.fresh(np.sort(words.hashes[docs >= least_docs]), seed)
    model.prior = float(labels.mean()) if len(labels) else 0.0
    if not len(words.windows) or not 0 < labels[np.unique(words.window_text)].mean() < 1:
        return model
    share = labels.mean()
    evidence = np.log((toxic + 4 * share) / (docs - toxic + 4 * (1 - share))) - np.log(share / (1 - share))
    lean = np.append(np.maximum(evidence, 0) ** 2, 0)
    score = np.concatenate([lean[words.windows[i:i + BLOCK]].sum(1) for i in range(0, len(words.windows), BLOCK)])
    r, first, second = np.random.default_rng(seed), {}, {}
    has = np.unique(words.window_text)
    begin = np.searchsorted(words.window_text, has)
    count, scored = 0, 0
    while count < updates:
        if count - scored >= updates // 4:
            score, scored = model.odds(words), count
        order = np.lexsort((-score, words.window_text))
        top = order[begin]
        clean = has[labels[has] == 0]
        other = begin[labels[has] == 0] + (r.random(len(clean)) * np.diff(np.append(begin, len(score)))[labels[has] == 0]).astype(int)
        chosen = r.permutation(np.concatenate([top, other]))
        for i in range(0, len(chosen), batch):
            now = chosen[i:i + batch]
            some, windows = _some(words, words.windows[now])
            gradient = model.gradient(model.inputs(some), some, windows, labels[words.window_text[now]])
            count += 1
            for k, g in gradient.items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                step = rate * (first[k] / (1 - 0.9 ** count)) / (np.sqrt(second[k] / (1 - 0.99 ** count)) + 1e-6)
                setattr(model, k, (getattr(model, k) - step).astype(np.float32))
    model.trained = True
    return model


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """The highest window score of each text; a text without words scores 0."""
    out = []
    for part in slices(column, SLICE):
        words = read_windows(read_texts(part))
        best = np.zeros(len(part))
        if not model.trained:
            best[:] = model.prior
        elif len(words.windows):
            np.maximum.at(best, words.window_text, _sigmoid(model.odds(words)))
        out.append(best)
    return np.concatenate(out) if out else np.zeros(0)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A network trained on at most ``SAMPLE`` texts of each label."""
    return labelled.fit(docs, labels, label, SAMPLE, train, key, text)


def toxicity(spark, text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text from 0 to 1; null and empty texts score 0."""
    sent = spark.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(sent.value, column), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
