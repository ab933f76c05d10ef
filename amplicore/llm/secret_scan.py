"""Find secrets in texts: fixed patterns, and a small convolutional network for what they miss.

Every long token with a digit is a candidate. The network sees the
characters of a candidate and its surroundings; a long candidate is seen in
successive windows, of which the most suspicious counts. It is trained on findings of
the patterns against the other candidates, with the words before a finding
hidden at times, so that it learns what secrets look like and not only how
they are announced.
"""

from __future__ import annotations

import logging
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Kinds of findings in order; for each the pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # the same matches as the pattern with its least length, found faster
KINDS = [*PATTERNS, "learned"]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: Characters seen before the candidate, of it, and after it.
BEFORE, INSIDE, AFTER = 16, 40, 8
#: Findings and other candidates used for training at most, each; the rest of both is judged only.
TRAINING_ROWS = 3000
#: Least share of held-out findings that the threshold keeps.
RECALL = 0.95
_log = logging.getLogger(__name__)


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern finding, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        pattern = _LONG_HEX if least == 24 else pattern
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted(found)


def _window(text: str, start: int, end: int) -> str:
    inside = text[start:end][:INSIDE]
    return text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + text[end:end + AFTER].ljust(AFTER, "\0")


def _windows(text: str, start: int, end: int) -> list[str]:
    """Windows that together hold every character of a candidate; the last one ends with it."""
    return [_window(text, at, end) for at in [*range(start, end - INSIDE, INSIDE), max(start, end - INSIDE)]]


def _scan(batches):
    """Findings and candidates of whole texts, as rows (doc_id, start, kind, end, windows); ``kind`` is null for a candidate."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = base_findings(text) if text else []
            covered = [(s, e) for s, _, e in found]
            rows += [(doc_id, s, kind, e, _windows(text, *_value(text, s, e))) for s, kind, e in found]
            if text:
                rows += [(doc_id, m.start(), None, m.end(), _windows(text, m.start(), m.end())) for m in CANDIDATE.finditer(text)
                         if not any(s < m.end() and m.start() < e for s, e in covered)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())))],
                                         ["doc_id", "start", "kind", "end", "windows"])


def _value(text: str, start: int, end: int) -> tuple[int, int]:
    """The part of a finding that is the secret itself."""
    m = PATTERNS["assign"][0].match(text, start, end)
    return (m.start(2), end) if m else (start, end)


class CharacterNetwork:
    """Embedding, one convolution, the largest response of each filter inside and around the candidate, a logistic output."""

    def __init__(self, seed: int = 7, embedding: int = 8, filters: int = 24, width: int = 5):
        rng = np.random.default_rng(seed)
        self.width, self.scale, self.shift = width, 1.0, 0.0
        self.p = {"e": rng.normal(0, 0.3, (129, embedding)), "w": rng.normal(0, 0.2, (width * embedding, filters)), "b": np.zeros(filters),
                  "v": rng.normal(0, 0.2, 2 * filters), "c": np.zeros(1)}

    @staticmethod
    def encode(windows: list[str]) -> np.ndarray:
        codes = np.array([[min(ord(c), 128) for c in w] for w in windows], np.int64).reshape(len(windows), BEFORE + INSIDE + AFTER)
        return codes

    def _forward(self, x: np.ndarray):
        e = self.p["e"][x]
        patches = np.concatenate([e[:, k:e.shape[1] - self.width + 1 + k] for k in range(self.width)], axis=2)
        r = np.maximum(patches @ self.p["w"] + self.p["b"], 0)
        r_in = r[:, BEFORE:BEFORE + INSIDE - self.width]
        at = r_in.argmax(1) + BEFORE, r.argmax(1)
        pooled = np.concatenate([np.take_along_axis(r, a[:, None], 1)[:, 0] for a in at], axis=1)
        return patches, at, pooled, pooled @ self.p["v"] + self.p["c"]

    def logits(self, windows: list[str]) -> np.ndarray:
        return np.concatenate([self._forward(self.encode(windows[i:i + 2000]))[3] for i in range(0, len(windows), 2000)] or [np.zeros(0)])

    def fit(self, windows: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 7) -> None:
        rng, x, moments, step = np.random.default_rng(seed), self.encode(windows), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}, 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
                batch = x[rows].copy()
                batch[rng.random(len(rows)) < 0.5, :BEFORE] = 0  # hide what announces the candidate
                patches, at, pooled, z = self._forward(batch)
                dz = (1 / (1 + np.exp(-z)) - labels[rows]) / len(rows)
                dpool = np.outer(dz, self.p["v"]) * (pooled > 0)
                g = {"v": pooled.T @ dz, "c": dz.sum(keepdims=True), "w": np.zeros_like(self.p["w"]), "b": np.zeros_like(self.p["b"]), "e": np.zeros_like(self.p["e"])}
                half, size = dpool.shape[1] // 2, self.p["e"].shape[1]
                for a, d in zip(at, (dpool[:, :half], dpool[:, half:])):
                    used = np.take_along_axis(patches[:, :, None, :], a[:, None, :, None], 1)[:, 0]  # row, filter, patch
                    g["w"] += np.einsum("nfp,nf->pf", used, d)
                    g["b"] += d.sum(0)
                    back = d[:, :, None] * self.p["w"].T[None]
                    for k in range(self.width):
                        np.add.at(g["e"], np.take_along_axis(batch, a + k, 1), back[:, :, k * size:(k + 1) * size])
                step += 1
                for k, (m, s) in moments.items():
                    m += 0.1 * (g[k] - m)
                    s += 0.01 * (g[k] ** 2 - s)
                    self.p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def calibrate(self, windows: list[str], labels: np.ndarray) -> float:
        """Fit probabilities to held-out labels; return the highest threshold that keeps ``RECALL`` of the findings."""
        z = self.logits(windows)
        for _ in range(300):
            error = 1 / (1 + np.exp(-(self.scale * z + self.shift))) - labels
            self.scale -= 0.05 * (error * z).mean() / (z.var() + 1)
            self.shift -= 0.05 * error.mean()
        probabilities = self.probabilities(windows)
        threshold = float(np.quantile(probabilities[labels == 1], 1 - RECALL, method="lower"))
        self.precision = float(labels[probabilities >= threshold].mean())
        _log.info("threshold %.3f keeps %.0f %% of held-out findings at a precision of %.3f", threshold, 100 * RECALL, self.precision)
        return threshold

    def probabilities(self, windows: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.logits(windows) + self.shift)))


def train(findings: DataFrame) -> tuple[CharacterNetwork, float] | None:
    """A network and threshold from a bounded sample of findings and other candidates; None if either kind is missing."""
    rows, folder = [], work_folder(findings.sparkSession, "secrets")
    for name, known in (("found", "kind IS NOT NULL"), ("other", "kind IS NULL")):
        window = F.get("windows", F.pmod(F.xxhash64("start", "doc_id"), F.size("windows")).cast("int"))
        chosen = findings.where(known).select("doc_id", "start", window.alias("window")).orderBy(F.xxhash64("doc_id", "start"), "window").select("window").limit(TRAINING_ROWS)
        # written first, so that the driver gets the chosen rows only and not those that every task proposes
        rows.append([r["window"] for r in materialize(chosen, folder, name).orderBy(F.xxhash64("window"), "window").collect()])
    if min(map(len, rows)) < 10:
        return None
    windows, labels = rows[0] + rows[1], np.repeat([1.0, 0.0], [len(rows[0]), len(rows[1])])
    held_out, network = np.arange(len(windows)) % 4 == 0, CharacterNetwork()
    pick = lambda mask: [w for w, m in zip(windows, mask) if m]
    network.fit(pick(~held_out), labels[~held_out])
    return network, network.calibrate(pick(held_out), labels[held_out])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return (doc_id, start, kind, end) for every secret in ``docs(doc_id, text)``; positions are code points, ``end`` exclusive.

    ``kind`` is one of ``KINDS``. Null and empty texts have none; other
    columns are ignored. Findings of the patterns are always returned.
    """
    folder = work_folder(docs.sparkSession, "secrets")
    findings = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, "doc_id long, start long, kind long, end long, windows array<string>"), folder, "findings")
    trained = train(findings)

    def judge(batches):
        for batch in batches:
            if trained and batch.num_rows:
                windows = batch.column("windows").to_pylist()
                first = np.cumsum([0, *map(len, windows[:-1])])
                keep = np.maximum.reduceat(trained[0].probabilities([w for ws in windows for w in ws]), first) >= trained[1]
                yield batch.select(["doc_id", "start", "end"]).filter(pa.array(keep))

    learned = findings.where("kind IS NULL").mapInArrow(judge, "doc_id long, start long, end long").withColumn("kind", F.lit(len(PATTERNS)).cast("long"))
    found = findings.where("kind IS NOT NULL").select("doc_id", "start", "end", "kind").unionByName(learned)
    return found.select("doc_id", "start", F.get(F.array(*map(F.lit, KINDS)), F.col("kind").cast("int")).alias("kind"), "end")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every row of ``documents``; rows that repeat a document report each place once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    place = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = find_secrets(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(place)).alias("places"))
    spans = lambda keep: F.coalesce(F.array_join(F.transform(F.filter("places", keep), lambda p: p["span"]), ","), F.lit(""))
    number = lambda k: F.coalesce(F.size(F.filter("places", lambda p: p["order"] == k)), F.lit(0)).cast("long")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *[F.when(F.col("places").isNull(), 0).otherwise(number(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS, 1)],
        F.sha2(spans(lambda p: p["order"] <= len(PATTERNS)), 256).alias("base_sha256"), spans(lambda p: p["order"] > 0).alias("spans"))
