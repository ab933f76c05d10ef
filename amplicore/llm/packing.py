"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces. Pieces are
dealt into groups of bounded size, and each group is packed by itself: for
the longest piece left, every permitted length is filled in turn by the piece
that fits best, and the length with the least cost is opened. At the end a
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.sources.tables import read_table

#: Permitted sequence lengths in words, and the cost of a sequence beyond its length, in words.
CAPACITIES = (512, 1024, 2048, 4096)
SEQUENCE_COST = 16
#: Characters of the texts that are packed together, on average: enough pieces to fill sequences, few enough for one task.
GROUP_CHARS = 8_000_000

_WORD = re.compile(r"[^ \t-\r]+")


def fill(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES, cost: int = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given sizes; return (length, numbers of its pieces) for every sequence.

    Every size must be between 1 and the largest capacity. Equal sizes are
    taken in order, so the result depends on the input only.
    """
    capacities = tuple(sorted(capacities))
    waiting: dict[int, list[int]] = {}
    for i in range(len(sizes) - 1, -1, -1):
        waiting.setdefault(sizes[i], []).append(i)
    present, bins = sorted(waiting), []
    while present:
        best = None
        for capacity in capacities[bisect_right(capacities, present[-1] - 1):]:
            chosen, room, used = [present[-1]], capacity - present[-1], {present[-1]: 1}
            while room and (k := bisect_right(present, room)):
                while k and used.get(present[k - 1], 0) == len(waiting[present[k - 1]]):
                    k -= 1  # all pieces of this size are in already
                if not k:
                    break
                size = present[k - 1]
                chosen.append(size)
                used[size], room = used.get(size, 0) + 1, room - size
            shrunk = next(c for c in capacities if c >= capacity - room)
            price = (shrunk + cost) / (capacity - room)
            if best is None or price <= best[0]:
                best = price, shrunk, chosen
        _, length, chosen = best
        bins.append((length, [waiting[size].pop() for size in chosen]))
        for size in set(chosen):
            if not waiting[size]:
                del waiting[size]
                present.pop(bisect_right(present, size) - 1)
    return bins


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Return one row per piece of ``docs(doc_id, text)``: where it lies in which training sequence.

    Columns: ``sequence_id``; ``capacity``, the sequence's length in words;
    ``start`` of the piece in it; ``n_words``; ``doc_id``; ``piece``, counted
    from 0; and its ``text``. The texts of a document's pieces joined in order
    give its whole text. Texts without words need no room and are left out.
    Rows that repeat a document are packed like different ones; other columns
    are ignored.
    """
    longest = max(capacities)
    n_chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = 1 + n_chars // GROUP_CHARS
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
        rows = []
        for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
            starts = [m.start() for m in _WORD.finditer(text)]
            for piece, k in enumerate(range(0, len(starts), longest)):
                end = starts[k + longest] if k + longest < len(starts) else len(text)
                rows.append((doc_id, piece, min(longest, len(starts) - k), text[starts[k] if k else 0:end]))
        out, prefix = [], int(pdf["group"].iat[0]) << 32
        for number, (capacity, pieces) in enumerate(fill([r[2] for r in rows], capacities)):
            start = 0
            for i in pieces:
                doc_id, piece, n_words, text = rows[i]
                out.append((prefix + number, capacity, start, n_words, doc_id, piece, text))
                start += n_words
        return pd.DataFrame(out, columns=["sequence_id", "capacity", "start", "n_words", "doc_id", "piece", "text"]).astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL").withColumn("group", group)
            .groupBy("group").applyInPandas(pack, "sequence_id long, capacity long, start long, n_words long, doc_id long, piece long, text string"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
