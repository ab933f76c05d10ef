"""Cut passages that occurred earlier in the corpus: every byte inside a 100-byte string seen before.

In every 100 bytes the 20-byte string with the smallest hash is an anchor, so
equal passages have equal anchors. Anchors are brought together with a hash
of all bytes that a 100-byte window around them can reach. An anchor whose
surroundings occurred earlier is a repeat as a whole. Only where equal
anchors have surroundings that partly agree, at the edges of repeated
passages, are single windows hashed and compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.llm import textarrays as ta
from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Bytes of a repeat at least, of an anchor, and starts of anchors within a window.
WINDOW, ANCHOR = 100, 20
STARTS = WINDOW - ANCHOR + 1
#: Two windows around one anchor that agree also agree in one of these stretches of 80 bytes, given by their start before the anchor.
STRETCH, BEFORE = 80, (0, 20, 40, 60)
#: Bytes of the string in a window, the one with the smallest hash, that says where the window is compared. Neighbouring windows mostly share it.
MEETING = 60


def _slide(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, from each position on; shorter at the end."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = combine(out[:-step], out[step:].copy())
        have += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, hashes: ta.SliceHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and the first and last byte in reach of every anchor of the texts in ``data``."""
    n = len(data)
    if n < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n - ANCHOR + 1)
    gram = hashes(at, at + ANCHOR)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[at]
    least = _slide(gram, STARTS, np.minimum)
    least[at + WINDOW > offsets[text + 1]] = 0  # no window starts so near the end of a text
    chosen = np.flatnonzero(_slide(np.concatenate((np.zeros(STARTS - 1, np.uint64), least)), STARTS, np.maximum)[:len(at)] == gram)
    return chosen, gram[chosen], np.maximum(offsets[text[chosen]], chosen - STARTS + 1), np.minimum(offsets[text[chosen] + 1], chosen + WINDOW)


def _anchor_rows(docs: DataFrame, n_ranges: int) -> DataFrame:
    def scan(batches):
        for batch in batches:
            ids, held = batch.column("doc_id").to_numpy(), []
            for row, data, offsets in ta.chunks(batch.column("text")):
                hashes = ta.SliceHashes(data)
                at, gram, low, high = anchors(data, offsets, hashes)
                if len(at):
                    text = np.searchsorted(offsets, at, "right") - 1
                    around = hashes(low, high) ^ ta.mix(((at - low) * 1000 + high - low).astype(np.uint64))
                    parts = [np.where((at - b >= low) & (at - b + STRETCH <= high), hashes(np.maximum(at - b, low), np.minimum(at - b + STRETCH, high)), ta.mix(at.astype(np.uint64) ^ gram)).astype(np.uint32)
                             for b in BEFORE]
                    held.append((gram, around, ids[row + text], (at - offsets[text]).astype(np.int32), *parts))
            if held:
                gram, around, doc, at, *parts = (np.concatenate(x) for x in zip(*held))
                # anchors have the smallest hashes around, nearly all of which fall in the first ranges unless they are mixed again
                yield ta.packed(ta.mix(gram), {"anchor": gram.astype(np.uint32), "around": around, "doc_id": doc, "at": at, **{f"part_{b}": p for b, p in zip(BEFORE, parts)}}, n_ranges)

    return docs.mapInArrow(scan, "part long, anchor binary, around binary, doc_id binary, at binary, " + ", ".join(f"part_{b} binary" for b in BEFORE))


def _judge_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per document, the anchors that repeat as a whole and those whose windows must be compared."""
    anchor, around = ta.unpacked(pdf["anchor"], np.uint32), ta.unpacked(pdf["around"], np.uint64)
    doc, at = ta.unpacked(pdf["doc_id"], np.int64), ta.unpacked(pdf["at"], np.int32)
    order = np.lexsort((at, doc, around, anchor))
    same = (np.diff(anchor[order], prepend=-1) == 0) & (np.diff(around[order], prepend=around[order[:1]] + np.uint64(1)) == 0)
    whole, first = order[same], order[~same]
    partly = np.zeros(len(first), bool)
    for b in BEFORE:
        key = (anchor[first].astype(np.uint64) << np.uint64(32)) | ta.unpacked(pdf[f"part_{b}"], np.uint32)[first]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        partly |= times[which] > 1
    found = np.concatenate((whole, first[partly]))
    out = pd.DataFrame({"doc_id": doc[found], "at": at[found], "whole": np.arange(len(found)) < len(whole)})
    return out.groupby(["doc_id", "whole"], as_index=False).agg(at=("at", list)).astype({"at": object})


def _window_rows(edges: DataFrame, n_ranges: int) -> DataFrame:
    """Packed hashes of all windows around the anchors of ``edges(doc_id, text, at)``; equal windows share a ``part``."""
    def scan(batches):
        for batch in batches:
            ids, places, held = batch.column("doc_id").to_numpy(), batch.column("at"), []
            for row, data, offsets in ta.chunks(batch.column("text")):
                hashes, each = ta.SliceHashes(data), np.arange(len(data) - MEETING + 1)
                meeting = _slide(hashes(each, each + MEETING), WINDOW - MEETING + 1, np.minimum)
                for i in range(len(offsets) - 1):
                    size = int(offsets[i + 1] - offsets[i])
                    wanted = np.zeros(size + 1, np.int32)
                    at = places[row + i].values.to_numpy(zero_copy_only=False)
                    np.add.at(wanted, np.maximum(at - STARTS + 1, 0), 1)
                    np.add.at(wanted, at + 1, -1)
                    start = np.flatnonzero(np.cumsum(wanted)[:max(0, size - WINDOW + 1)] > 0)
                    held.append((meeting[offsets[i] + start], hashes(offsets[i] + start, offsets[i] + start + WINDOW), np.full(len(start), ids[row + i]), start.astype(np.int32)))
            if held:
                meeting, key, doc, start = (np.concatenate(x) for x in zip(*held))
                yield ta.packed(ta.mix(meeting), {"key": key, "doc_id": doc, "at": start}, n_ranges)

    return edges.mapInArrow(scan, "part long, key binary, doc_id binary, at binary")


def _judge_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    key, doc, at = ta.unpacked(pdf["key"], np.uint64), ta.unpacked(pdf["doc_id"], np.int64), ta.unpacked(pdf["at"], np.int32)
    order = np.lexsort((at, doc, key))
    again = order[np.diff(key[order], prepend=~key[order[:1]]) == 0]
    return pd.DataFrame({"doc_id": doc[again], "at": at[again]}).groupby("doc_id", as_index=False).agg(at=("at", list)).astype({"at": object})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept) for ``docs(doc_id, text)``.

    ``kept`` holds the UTF-8 bytes of the text without every byte covered by
    a string of 100 bytes that also starts earlier: in a document with a
    smaller ``doc_id``, or before in the same one. ``n_spans`` counts the
    maximal runs cut. A null text is empty. ``doc_id`` must be unique; rows
    where it is null are left out, other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    folder, n_ranges = work_folder(docs.sparkSession, "repeated-spans"), ta.range_count(docs)
    judged = _anchor_rows(docs, n_ranges).groupBy("part").applyInPandas(_judge_anchors, "doc_id long, whole boolean, at array<int>")
    judged = materialize(judged.groupBy("doc_id", "whole").agg(F.flatten(F.collect_list("at")).alias("at")), folder, "anchors")
    edges = judged.where("NOT whole").join(docs, "doc_id").select("doc_id", "text", "at")
    windows = _window_rows(edges, n_ranges).groupBy("part").applyInPandas(_judge_windows, "doc_id long, at array<int>")
    windows = materialize(windows.groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("windows")), folder, "windows")

    def cut(batches):
        for batch in batches:
            rows = []
            for row, data, offsets in ta.chunks(batch.column("text")):
                for i in range(len(offsets) - 1):
                    text = data[offsets[i]:offsets[i + 1]]
                    covered = np.zeros(len(text) + 1, np.int32)
                    for name, before in (("whole", STARTS - 1), ("windows", 0)):
                        if (at := batch.column(name)[row + i].values) is not None:
                            at = at.to_numpy(zero_copy_only=False)
                            np.add.at(covered, np.maximum(at - before, 0), 1)
                            np.add.at(covered, np.minimum(at + WINDOW, len(text)), -1)
                    gone = np.cumsum(covered)[:-1] > 0
                    rows.append((len(text), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(text) else 0, text[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                                              "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    whole = judged.where("whole").select("doc_id", F.col("at").alias("whole"))
    return (docs.join(whole, "doc_id", "left").join(windows, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is cut from every row of ``documents`` as a repeat, with a digest of what is left."""
    return cut_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
