"""A small text classifier: bidirectional gated recurrent units with attention pooling.

Each word enters as the sum of a word vector and the mean vector of its
character sequences, both hashed, so an unseen form of a known stem is still
recognised.  A text is cut into overlapping windows of words; its score is that
of its highest window, in training as in scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WINDOW = 64
STRIDE = 48
VECTOR = 16
HIDDEN = 8
BUCKETS = 1 << 15
CHARACTER_SPANS = (3, 4, 5)
PAD = 0
MAX_WORD_BYTES = 256
# Learning hides half of the word vectors, so that word parts must carry the meaning as well.
WORD_VECTORS_KEPT = 0.5
TABLES = ("word", "characters")
REMEMBERED_WORDS = 400_000
WINDOWS_AT_ONCE = 2048

# Lower-cased ASCII punctuation and control characters part words.
_APART = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words(text: str) -> list[bytes]:
    """Lower-case words; a run without blanks longer than 256 bytes becomes several."""
    found = text.lower().encode("utf-8", "replace").translate(_APART).split()
    if found and max(map(len, found)) > MAX_WORD_BYTES:
        return [w[i:i + MAX_WORD_BYTES] for w in found for i in range(0, len(w), MAX_WORD_BYTES)]
    return found


def word_features(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, buckets of all their character sequences, and where each word's begin."""
    joined = b"".join(b"<%s>" % w for w in found)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 2
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(joined))  # bytes up to the word's end
    padded = np.frombuffer(joined + bytes(max(CHARACTER_SPANS)), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(found)), lengths)
    buckets, owners = [], []
    for span in CHARACTER_SPANS:
        key = np.full(len(joined), span, np.uint32)
        for i in range(span):
            key = key * np.uint32(0x01000193) ^ padded[i:i + len(joined)]
        inside = left >= span
        buckets.append(_bucket(key[inside]))
        owners.append(owner[inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    whole = np.add.reduceat((np.arange(len(joined), dtype=np.uint32) - np.repeat(ends - lengths, lengths).astype(np.uint32)
                             + np.uint32(1)) * np.uint32(0x9E3779B1) * (padded[:len(joined)] + np.uint32(7)), ends - lengths)
    return _bucket(whole.astype(np.uint32)), np.concatenate(buckets)[order], np.searchsorted(owners[order], np.arange(len(found)))


def _bucket(key: np.ndarray) -> np.ndarray:
    key = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return ((key ^ (key >> np.uint32(13))) % np.uint32(BUCKETS)).astype(np.int64)


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Parameters, training and scoring."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        make = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.p = {
            "word": make(BUCKETS, VECTOR) * 10, "characters": make(BUCKETS, VECTOR) * 100,
            "input": make(2, VECTOR, 3 * HIDDEN), "input_bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": make(2, HIDDEN, 3 * HIDDEN), "attend": make(2 * HIDDEN, HIDDEN),
            "attend_out": make(HIDDEN, 1), "out": make(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; needed after the parameters change."""
        self.known: dict[bytes, int] = {}
        # The padding word keeps the update gate shut, so states pass it unchanged.
        self.projected = np.zeros((1024, 2, 3 * HIDDEN), np.float32)
        self.projected[PAD, :, :HIDDEN] = 60

    # -- scoring ---------------------------------------------------------

    def ids(self, found: list[bytes]) -> np.ndarray:
        """Rows of ``projected`` for the words, adding unknown ones."""
        new = list(set(found).difference(self.known))
        if new:
            start = len(self.known) + 1
            self.known.update(zip(new, range(start, start + len(new))))
            end = start + len(new)
            if end > len(self.projected):
                grown = np.zeros((2 * end, 2, 3 * HIDDEN), np.float32)
                grown[:start] = self.projected[:start]
                self.projected = grown
            for i in range(0, len(new), 10_000):
                x = self._vectors(*word_features(new[i:i + 10_000]))
                self.projected[start + i:start + i + len(x)] = (x @ self.p["input"] + self.p["input_bias"]).transpose(1, 0, 2)
        return np.fromiter(map(self.known.__getitem__, found), np.int32, len(found))

    def _vectors(self, whole, parts, starts, keep=WORD_VECTORS_KEPT) -> np.ndarray:
        counts = np.diff(np.append(starts, len(parts)))[:, None]
        return self.p["word"][whole] * np.float32(keep) + np.add.reduceat(self.p["characters"][parts], starts) / counts

    @staticmethod
    def windows(ids: np.ndarray) -> np.ndarray:
        """Overlapping windows over all of a text; the last one ends with it."""
        if len(ids) <= WINDOW:
            return np.pad(ids, (0, WINDOW - len(ids)), constant_values=PAD)[None]
        starts = np.append(np.arange(0, len(ids) - WINDOW, STRIDE), len(ids) - WINDOW)
        return np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[starts]

    def logits(self, texts: Iterable[str]) -> Iterator[float]:
        """The highest window's log odds of each text, in order."""
        waiting, owners, n_waiting, best = [], [], 0, []

        def run():
            scores = self._forward(self.projected, np.concatenate(waiting))[0]
            np.maximum.at(top := np.array(best), np.concatenate(owners), scores)
            return top
        for text in texts:
            if len(self.known) > REMEMBERED_WORDS:
                if waiting:
                    best = run().tolist()
                    waiting, owners, n_waiting = [], [], 0
                self.forget()
            cut = self.windows(self.ids(words(text)))
            best.append(-np.inf)
            for i in range(0, len(cut), WINDOWS_AT_ONCE):
                waiting.append(part := cut[i:i + WINDOWS_AT_ONCE])
                owners.append(np.full(len(part), len(best) - 1))
                n_waiting += len(part)
                if n_waiting >= WINDOWS_AT_ONCE:
                    best = run().tolist()
                    waiting, owners, n_waiting = [], [], 0
        yield from run() if waiting else best

    def _forward(self, projected: np.ndarray, ids: np.ndarray, keep: bool = False):
        """Log odds of each window (rows of word ids) and, to train, what the way back needs."""
        n, steps, p = len(ids), ids.shape[1], self.p
        ids = np.ascontiguousarray(ids.T)
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        kept = {}
        for way in (0, 1):
            u, table = p["state"][way], np.ascontiguousarray(projected[:, way])
            h, own = np.zeros((n, HIDDEN), np.float32), slice(way * HIDDEN, (way + 1) * HIDDEN)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                x, hu = table[ids[t]], h @ u
                gates = _gate(x[:, :2 * HIDDEN] + hu[:, :2 * HIDDEN])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + reset * hu[:, 2 * HIDDEN:])
                if keep:
                    kept[way, t] = (h, update, reset, new, hu[:, 2 * HIDDEN:])
                h = new + update * (h - new)
                states[t, :, own] = h
        looked = np.tanh(states @ p["attend"])
        weight = (looked @ p["attend_out"])[..., 0]
        weight[(ids == PAD) & (np.arange(steps)[:, None] > 0)] = -np.inf
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return (pooled @ p["out"])[:, 0] + p["out_bias"], (ids, states, looked, weight, pooled, kept)

    # -- training --------------------------------------------------------

    def gradients(self, projected: np.ndarray, ids: np.ndarray, d_logit: np.ndarray, memory) -> tuple[dict, np.ndarray]:
        """Gradients of the recurrent part, and of ``projected``."""
        p, (ids, states, looked, weight, pooled, kept) = self.p, memory
        g = {"out": pooled.T @ d_logit[:, None], "out_bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["out"].T
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        d_looked = d_weight[..., None] * p["attend_out"][:, 0] * (1 - looked ** 2)
        g["attend_out"] = np.einsum("tnh,tn->h", looked, d_weight)[:, None]
        g["attend"] = np.einsum("tnh,tnk->hk", states, d_looked)
        d_states = weight[..., None] * d_pooled + d_looked @ p["attend"].T
        g["state"] = np.zeros_like(p["state"])
        d_projected = np.zeros_like(projected)
        steps = len(ids)
        for way in (0, 1):
            u, d_h = p["state"][way], 0
            for t in range(steps - 1, -1, -1) if way == 0 else range(steps):
                h, update, reset, new, hn = kept[way, t]
                d_h = d_h + d_states[t, :, way * HIDDEN:(way + 1) * HIDDEN]
                d_new = d_h * (1 - update) * (1 - new ** 2)
                d_x = np.concatenate([d_h * (h - new) * update * (1 - update),
                                      d_new * hn * reset * (1 - reset), d_new], 1)
                np.add.at(d_projected[:, way], ids[t], d_x)
                d_x[:, 2 * HIDDEN:] *= reset
                g["state"][way] += h.T @ d_x
                d_h = d_h * update + d_x @ u.T
        d_projected[PAD] = 0
        return g, d_projected

    def fit(self, texts: list[str], labels: list[int], base_rate: float, updates: int = 400, batch: int = 64,
            rate: float = 0.01) -> "GatedNetwork":
        """Learn from labelled texts (Adam, logistic loss).

        Both classes weigh the same while learning; ``base_rate``, the share of
        label 1 to expect among the texts to score, enters at the end.
        """
        y = np.asarray(labels, np.float32)
        if not len(y) or y.min() == y.max():
            self.p["out"][:] = 0
            self.p["out_bias"][:] = 4 if y.any() else -4  # nothing to tell apart: the one label, or 0
            return self
        weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
        split, r = [words(t) for t in texts], np.random.default_rng(11)
        self._start_from_counts(split, y)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        for _ in range(-(-updates * batch // len(y))):
            order = r.permutation(len(y))
            for i in range(0, len(y), batch):
                rows, step = order[i:i + batch], step + 1
                vocabulary = {w: k + 1 for k, w in enumerate(dict.fromkeys(w for j in rows for w in split[j]))}
                if not vocabulary:
                    continue
                features = word_features(list(vocabulary))
                x = self._vectors(*features, keep=(r.random((len(vocabulary), 1)) < WORD_VECTORS_KEPT))
                projected = np.zeros((len(x) + 1, 2, 3 * HIDDEN), np.float32)
                projected[PAD, :, :HIDDEN] = 60
                projected[1:] = (x @ self.p["input"] + self.p["input_bias"]).transpose(1, 0, 2)
                cut = [self.windows(np.array([vocabulary[w] for w in split[j]], np.int32)) for j in rows]
                scores, starts = self._forward(projected, np.concatenate(cut))[0], np.cumsum([0] + [len(c) for c in cut])
                top = np.stack([c[scores[a:a + len(c)].argmax()] for c, a in zip(cut, starts)])
                logit, memory = self._forward(projected, top, keep=True)
                d = (_gate(logit) - y[rows]) * weigh[rows] / len(rows)
                g, d_projected = self.gradients(projected, top, d, memory)
                self._word_gradients(g, d_projected[1:].transpose(1, 0, 2), x, *features)
                for k, v in g.items():
                    first[k] += 0.1 * (v - first[k])
                    second[k] += 0.01 * (v * v - second[k])
                    size = rate * max(0.02, 1 - step / updates) / (1 - 0.9 ** step)
                    self.p[k] -= size * first[k] / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        self.p["out_bias"] += np.log(base_rate / (1 - base_rate))
        self.forget()
        return self

    def _start_from_counts(self, split: list[list[bytes]], y: np.ndarray) -> None:
        """Set each vector's first component to how much its word or sequence speaks for label 1.

        That is the smoothed log ratio of the shares of texts that hold it.
        """
        seen = {k: np.zeros((2, BUCKETS), np.float32) for k in TABLES}
        for found, label in zip(split, y):
            if found:
                whole, parts, _ = word_features(list(set(found)))
                for k, buckets in zip(TABLES, (whole, parts)):
                    seen[k][int(label), np.unique(buckets)] += 1
        for k, (without, with_) in seen.items():
            texts = np.array([len(y) - y.sum(), y.sum()])
            expected = (without + with_) / len(y)
            self.p[k][:, 0] = (np.log((with_ + 2) / (texts[1] * expected + 2))
                               - np.log((without + 2) / (texts[0] * expected + 2)))

    def _word_gradients(self, g: dict, d_projected: np.ndarray, x, whole, parts, starts) -> None:
        g["input"] = x.T @ d_projected
        g["input_bias"] = d_projected.sum(1, keepdims=True)
        d_x = (d_projected @ self.p["input"].transpose(0, 2, 1)).sum(0)
        counts = np.diff(np.append(starts, len(parts)))
        used = d_x.any(1)  # most words are outside the windows that were learnt from
        in_used = np.repeat(used, counts)
        for name, at, d in (("word", whole[used], d_x[used]),
                            ("characters", parts[in_used], np.repeat(d_x[used] / counts[used, None], counts[used], 0))):
            g[name] = np.stack([np.bincount(at, d[:, k], BUCKETS) for k in range(VECTOR)], 1).astype(np.float32)
