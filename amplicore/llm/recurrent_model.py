"""Score documents with a gated recurrent language model over exact corpus counts.

All words of all training documents are counted. Documents are dealt into
blocks; a block asks for the counts of its distinct words only, so a frequent
word costs one entry per block. The network predicts a word's class and then
the word within the class; words beyond its vocabulary share one entry, from
which their counts take over. Its state is carried along the whole document.
The network learns from all training documents: tasks train copies of it on
their own documents, and the copies are averaged a few times on the way.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.llm import textarrays as ta
from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Classes and words per class of the network's vocabulary; its first entry stands for all other words.
CLASSES, CLASS_WORDS = 32, 32
#: Units of state and embedding.
UNITS = 16
#: Parts of the training documents, after each of which the tasks' networks are averaged; groups that add up the networks.
TURNS, SUMS = 3, 16
#: Sequences that a task trains on side by side at most, and the steps it takes at least if there are enough tokens.
FIT_STREAMS, FIT_STEPS = 256, 64
#: Documents scored side by side, and tokens between outputs (and of truncated backpropagation).
STREAMS, STEPS = 1024, 24
FOLDS, HELD_OUT = 5, 1
END = np.uint64(0x5DEECE66D1234567)


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of all training."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, an end token after each text; and where each text starts, with the total last."""
    hashes, sizes = [], []
    for _, data, offsets in ta.chunks(texts):
        start, end, first = ta.words(data, offsets)
        hashes.append(np.insert(ta.SliceHashes(data, fold_case=True)(start, end), first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(([0], *sizes)).cumsum()


class GatedNetwork:
    """One gated recurrent layer with a class-factored softmax, in single precision."""

    def __init__(self, counts: np.ndarray, seed: int = 3):
        rng, h = np.random.default_rng(seed), UNITS
        normal = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        share = np.log((counts.reshape(CLASSES, CLASS_WORDS) + 0.5) / (counts.sum() + 0.5 * counts.size)).astype(np.float32)
        top = np.logaddexp.reduce(share, axis=1)
        self.p = {"e": normal(counts.size, h), "wx": normal(h, 3 * h), "wh": normal(h, 3 * h), "b": np.zeros(3 * h, np.float32),
                  "c": 0.1 * normal(h, CLASSES), "cb": top, "o": 0.1 * normal(CLASSES, h, CLASS_WORDS), "ob": share - top[:, None]}

    def steps(self, ids: np.ndarray, state: np.ndarray):
        """States before and after each column of ``ids``, with the gates."""
        h, x, trail = UNITS, self.p["e"][ids] @ self.p["wx"] + self.p["b"], []
        for t in range(ids.shape[1]):
            a = state @ self.p["wh"]
            gates = 1 / (1 + np.exp(-(x[:, t, :2 * h] + a[:, :2 * h])))
            new = np.tanh(x[:, t, 2 * h:] + gates[:, :h] * a[:, 2 * h:])
            after = state + gates[:, h:] * (new - state)
            trail.append((state, gates, new, a[:, 2 * h:]))
            state = after
        return trail, state

    def log_probabilities(self, states: np.ndarray, ids: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word given the state before it; with ``grads`` also the gradient of the states."""
        classes = ids // CLASS_WORDS
        z = states @ self.p["c"] + self.p["cb"]
        z -= z.max(1, keepdims=True)
        ez = np.exp(z)
        total, rows = ez.sum(1), np.arange(len(ids))
        out, back = z[rows, classes] - np.log(total), None
        if grads is not None:
            d = ez / total[:, None]
            d[rows, classes] -= 1
            grads["c"], grads["cb"], back = states.T @ d, d.sum(0), d @ self.p["c"].T
        order = np.argsort(classes, kind="stable")
        cut = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            if len(at := order[cut[k]:cut[k + 1]]):
                s, word = states[at], ids[at] % CLASS_WORDS
                z = s @ self.p["o"][k] + self.p["ob"][k]
                z -= z.max(1, keepdims=True)
                ez = np.exp(z)
                total = ez.sum(1)
                out[at] += z[np.arange(len(at)), word] - np.log(total)
                if grads is not None:
                    d = ez / total[:, None]
                    d[np.arange(len(at)), word] -= 1
                    grads["o"][k], grads["ob"][k] = s.T @ d, d.sum(0)
                    back[at] += d @ self.p["o"][k].T
        return out, back

    def fit(self, ids: np.ndarray, streams: int = 64, rate: float = 0.004) -> None:
        """Train on one long token sequence, cut into streams, by truncated backpropagation; every token counts."""
        length, h = -(-(len(ids) - 1) // streams), UNITS
        inside = (np.arange(streams * length) < len(ids) - 1).reshape(streams, length)
        ids = np.append(ids, np.zeros(streams * length + 1 - len(ids), ids.dtype))
        x, y = ids[:-1].reshape(streams, length), ids[1:].reshape(streams, length)
        state, moments, step = np.zeros((streams, h), np.float32), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}, 0
        for t in range(0, length, STEPS):
            ids_in, real = x[:, t:t + STEPS], inside[:, t:t + STEPS]
            trail, last = self.steps(ids_in, state)
            after = np.stack([s[0] for s in trail[1:]] + [last], 1)
            g = {k: np.zeros_like(v) for k, v in self.p.items()}
            back, carried = np.zeros_like(after), 0
            back[real] = self.log_probabilities(after[real], y[:, t:t + STEPS][real], g)[1]
            dx = np.zeros((*ids_in.shape, 3 * h), np.float32)
            for k in range(len(trail) - 1, -1, -1):
                before, gates, new, a = trail[k]
                d, r, u = back[:, k] + carried, gates[:, :h], gates[:, h:]
                dn = d * u * (1 - new * new)
                du = d * (new - before) * u * (1 - u)
                dr = dn * a * r * (1 - r)
                da = np.concatenate((dr, du, dn * r), 1)
                dx[:, k] = np.concatenate((dr, du, dn), 1)
                g["wh"] += before.T @ da
                carried = d * (1 - u) + da @ self.p["wh"].T
            flat = dx.reshape(-1, 3 * h)
            g["wx"], g["b"] = self.p["e"][ids_in].reshape(-1, h).T @ flat, flat.sum(0)
            np.add.at(g["e"], ids_in.ravel(), flat @ self.p["wx"].T)
            state, step = last, step + 1
            for k, (m, s) in moments.items():
                grad = g[k] / streams
                m += 0.1 * (grad - m)
                s += 0.01 * (grad * grad - s)
                self.p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, weights: np.ndarray) -> None:
        ends = np.cumsum([v.size for v in self.p.values()])
        self.p = {k: w.reshape(v.shape).astype(np.float32) for (k, v), w in zip(self.p.items(), np.split(weights, ends[:-1]))}

    def score(self, ids: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of every whole document; each begins after an end token."""
        sizes, out = np.diff(starts), np.zeros(len(starts) - 1)
        order = np.argsort(-sizes, kind="stable")
        for i in range(0, len(order), STREAMS):
            docs = order[i:i + STREAMS]
            state, previous = np.zeros((len(docs), UNITS), np.float32), np.full(len(docs), end)
            for t in range(0, sizes[docs[0]], STEPS):
                docs = docs[:np.searchsorted(-sizes[docs], -t)]  # the longer ones go on
                at = starts[docs][:, None] + np.arange(t, min(t + STEPS, sizes[docs[0]]))
                inside = at < starts[docs + 1][:, None]
                word = ids[np.where(inside, at, 0)]
                trail, last = self.steps(np.column_stack((previous[:len(docs)], word[:, :-1])), state[:len(docs)])
                after = np.stack([s[0] for s in trail[1:]] + [last], 1)
                log_p = np.zeros(word.shape)
                log_p[inside] = self.log_probabilities(after[inside], word[inside])[0]
                out[docs] += log_p.sum(1)
                state, previous = last, word[:, -1]
        return out


def _counts(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Training counts of all words: one row per block and hash range, and per range its totals and most frequent words (block null)."""
    def ask(table: pa.Table) -> pa.Table:
        hashes, starts = tokens(table.column("text"))
        trains = np.repeat([not held_out(d) for d in table.column("doc_id").to_pylist()], np.diff(starts))
        keys, which = np.unique(hashes, return_inverse=True)
        batch = ta.packed(keys, {"keys": keys, "n": np.bincount(which, trains, len(keys)).astype(np.uint32)}, n_ranges)
        return pa.Table.from_batches([batch.append_column("block", pa.array([table.column("block")[0].as_py()] * len(batch), pa.int64()))]).select(["block", "part", "keys", "n"])

    def answer(table: pa.Table) -> pa.Table:
        blobs = table.column("keys").to_pylist()
        keys, which = np.unique(ta.unpacked(blobs, np.uint64), return_inverse=True)
        n = np.bincount(which, ta.unpacked(table.column("n").to_pylist(), np.uint32), len(keys)).astype(np.int64)
        top = np.argsort(-n, kind="stable")[:CLASSES * CLASS_WORDS]
        ends = np.cumsum([len(b) // 8 for b in blobs])
        replies = [x.tobytes() for x in np.split(n[which], ends[:-1])]
        part = table.column("part")[0].as_py()
        return pa.table({"block": pa.array([*table.column("block").to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(blobs) + 1), pa.int64()),
                         "n": pa.array([*replies, n[top].tobytes()], pa.binary()), "keys": pa.array([None] * len(blobs) + [keys[top].tobytes()], pa.binary()),
                         "tokens": pa.array([None] * len(blobs) + [int(n.sum())], pa.int64()), "words": pa.array([None] * len(blobs) + [int((n > 0).sum())], pa.int64())})

    return (docs.groupBy("block").applyInArrow(ask, "block long, part long, keys binary, n binary")
            .groupBy("part").applyInArrow(answer, "block long, part long, n binary, keys binary, tokens long, words long"))


def _learn(network: GatedNetwork, docs: DataFrame, known) -> None:
    """Train ``network`` on every text of ``docs``; ``known`` gives the numbers of hashed words.

    In each turn the tasks train copies of the network on another part of the
    documents. The copies are averaged by the tokens they have seen.
    """
    def train(batches):
        ids = [known(tokens(b.column("text"))[0]).astype(np.int16) for b in batches]
        ids = np.concatenate([known(np.array([END])).astype(np.int16), *ids])
        if len(ids) > 1:
            network.fit(ids, min(max(len(ids) // (FIT_STEPS * STEPS), 1), FIT_STREAMS), 0.008)
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [task % SUMS], "task": [task], "tokens": [len(ids) - 1], "weights": [network.weights().tobytes()]})

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("task")
        total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(pdf["tokens"], pdf["weights"]))
        return pd.DataFrame({"part": pdf["part"].iloc[:1], "tokens": [pdf["tokens"].sum()], "weights": [total.tobytes()]})

    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(TURNS))
    for k in range(TURNS):
        sums = (docs.where(turn == k).select("text").mapInArrow(train, "part long, task long, tokens long, weights binary")
                .groupBy("part").applyInPandas(add_up, "part long, tokens long, weights binary").collect())
        if sums:
            sums.sort(key=lambda r: r["part"])
            network.set_weights(sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums))


def score_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for ``docs(doc_id, text)``.

    Tokens are lower-cased words and an end. ``base_score`` is the log10
    probability by smoothed counts of the training documents, ``score`` that
    of the network. A null or blank text has the end token only; a document
    with a null id is used for training; other columns are ignored.
    """
    folder, n_ranges = work_folder(docs.sparkSession, "recurrent-model"), ta.range_count(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_ranges // 2)))
    counts = materialize(_counts(blocked, n_ranges), folder, "counts")
    totals = counts.where("block IS NULL").agg(F.sum("tokens"), F.sum("words")).first()
    train_tokens, n_words = totals[0] or 0, totals[1] or 0
    # the most frequent words of each range, of which the network takes the most frequent of all; merged in Spark
    def spread(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"word": ta.unpacked(b.column("keys").to_pylist(), np.int64), "n": ta.unpacked(b.column("n").to_pylist(), np.int64)})
    top = counts.where("block IS NULL").select("keys", "n").mapInArrow(spread, "word long, n long").where("n > 0").orderBy(F.desc("n"), "word").limit(CLASSES * CLASS_WORDS - 1).collect()
    words, often = np.array([r["word"] for r in top], np.int64).astype(np.uint64), np.array([r["n"] for r in top], np.int64)
    by_hash = np.argsort(words)
    sorted_words = words[by_hash]

    def known(hashes: np.ndarray) -> np.ndarray:
        """Numbers in the network's vocabulary, 0 for other words."""
        if not len(words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(sorted_words, hashes), len(words) - 1)
        return np.where(sorted_words[at] == hashes, by_hash[at] + 1, 0)

    rest = train_tokens - int(often.sum())
    network = GatedNetwork(np.concatenate(([rest], often, np.zeros(CLASSES * CLASS_WORDS - 1 - len(often)))))
    is_training = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)) != HELD_OUT
    _learn(network, docs.where(is_training), known)
    end, log_rest = int(known(np.array([END]))[0]), np.log(rest + 0.5 * (n_words - len(words)) + 0.5)

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, starts = tokens(texts.column("text"))
        order = np.argsort(replies.column("part").to_numpy(), kind="stable")
        blobs = replies.column("n").to_pylist()
        count = ta.unpacked([blobs[i] for i in order], np.int64)[np.unique(hashes, return_inverse=True)[1]]
        ids, first = known(hashes), starts[:-1]
        add = lambda values: np.add.reduceat(values, first)
        base = add(np.log10((count + 0.5) / (train_tokens + 0.5 * (n_words + 1))))
        rare = add(np.where(ids == 0, np.log(count + 0.5) - log_rest, 0.0))
        doc_ids = texts.column("doc_id").to_pylist()
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array([held_out(d) for d in doc_ids], pa.bool_()), "n_tokens": np.diff(starts).astype(np.int64),
                         "n_known": add((count > 0).astype(np.int64)), "train_tokens": np.full(len(first), train_tokens, np.int64), "base_score": base,
                         "score": (network.score(ids, starts, end) + rare) / np.log(10)})

    return blocked.groupBy("block").cogroup(counts.where("block IS NOT NULL").select("block", "part", "n").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every row of ``documents``."""
    return score_documents(read_table(spark, data_dir, "documents"))
