"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

A byte-level tokenizer encodes every word of a text by itself, so each
distinct word needs to be encoded only once, however often the corpus holds
it. Texts are split into words block by block; a block keeps its texts as
numbers of its own words. The words of all blocks are encoded in one table,
and their ids go back to the places that the numbers mark.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from amplicore.session import work_folder
from amplicore.sources.tables import read_table

#: File of the tokenizer in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: A block is closed once its texts have this many words in all, which bounds the memory for it; a longer text is a block by itself.
BLOCK_WORDS = 1_000_000
#: Words encoded, and texts decoded, at a time: what the tokenizer and the lookup return is far larger than the words and texts.
CHUNK_WORDS, CHUNK_TEXTS = 4096, 256

#: How byte-level tokenizers split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Vocabulary:
    """What tasks need of a tokenizer file: sent as text, made ready once per process."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        kind = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or parts["post_processor"] or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex", True) or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only byte-level tokenizers that keep texts as they are can encode word by word")
        #: Texts that are tokens of their own wherever they stand, longest first.
        self.whole = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)

    def split(self, text: str) -> list[str]:
        """The words of a text; joined, they give the text."""
        if not any(t in text for t in self.whole):
            return WORD.findall(text)
        found = []
        for i, piece in enumerate(regex.split("(" + "|".join(map(regex.escape, self.whole)) + ")", text)):
            found += [piece] if i % 2 else WORD.findall(piece)
        return found


@cache
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _pieces(definition: str) -> pa.Array:
    """Bytes of every id; the last entry, empty, is for ids that don't exist."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}  # bytes are written as printable characters
    parts = json.loads(definition)
    ids = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    pieces = [b""] * (max(ids.values()) + 2)
    for text, i in ids.items():
        pieces[i] = bytes(byte_of[c] for c in text) if all(c in byte_of for c in text) else text.encode()
    return pa.array(pieces, pa.binary())


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, by default ``TOKENIZER_FILE`` in the folder of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: those of equal weight together, as the higher ones are mostly zero."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n).T.copy().view("<u4").ravel()


_BLOCKS = pa.schema({"block": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "n": pa.int32(), "size": pa.int32(), "packed": pa.binary()})


def _words_of(block: int, number: dict[str, int], n_parts: int) -> list[dict]:
    """A block's words, one row per part of the word table, and the numbers that they have in the block."""
    words = sorted((crc32(word) % n_parts, word, i) for i, word in enumerate(w.encode() for w in number))
    rows = [{"block": block, "part": -1, "n": len(words), "packed": _packed(np.array([w[2] for w in words], np.uint32))}]
    for part, found in groupby(words, itemgetter(0)):
        found = [w[1] for w in found]
        joined = b"\xff".join(found)  # a byte that UTF-8 never has
        rows.append({"block": block, "part": part, "n": len(found), "size": len(joined), "packed": pa.compress(joined, "zstd", asbytes=True)})
    return rows


def _numbered(batches, vocabulary: Vocabulary, n_parts: int, block_words: int):
    """Per text a row with the numbers of its words, and per block what ``_words_of`` gives."""
    block, number, n_words = TaskContext.get().partitionId() << 32, {}, 0
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = vocabulary.split(text.as_py() or "")
            for word in words:
                if word not in number:
                    number[word] = len(number)
            rows.append({"block": block, "doc_id": doc_id, "n": len(words), "packed": _packed(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))})
            n_words += len(words)
            if n_words >= block_words:
                rows += _words_of(block, number, n_parts)
                block, number, n_words = block + 1, {}, 0
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS)
    if number:
        yield pa.RecordBatch.from_pylist(_words_of(block, number, n_parts), _BLOCKS)


def _encoded(part: pa.Table, definition: str) -> pa.Table:
    """Encode each distinct word of one part of the word table once, and answer every block that has it."""
    asked = [pa.decompress(packed.as_py(), size, "zstd", asbytes=True).split(b"\xff") for packed, size in zip(part["packed"], part["size"].to_pylist())]
    table = {word: i for i, word in enumerate(dict.fromkeys(word for words in asked for word in words))}
    ids, rows = [], []
    for words in batched(table, CHUNK_WORDS):
        ids += [np.array(e.ids, np.uint32) for e in _tokenizer(definition).encode_batch([w.decode() for w in words], add_special_tokens=False)]
    for block, words in zip(part["block"].to_pylist(), asked):
        found = [ids[table[w]] for w in words]
        flat = np.concatenate(found)
        rows.append({"block": block, "part": part["part"][0].as_py(), "n": len(words), "n_ids": len(flat),
                     "counts": _packed(np.fromiter(map(len, found), np.uint32, len(found))), "ids": _packed(flat)})
    return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "part": pa.int32(), "n": pa.int32(), "n_ids": pa.int32(), "counts": pa.binary(), "ids": pa.binary()}))


def _placed(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Put the ids of a block's words where its texts have the words' numbers."""
    answers, rows = answers.sort_by("part").to_pylist(), rows.sort_by([("part", "ascending")]).to_pylist()
    order = np.concatenate([np.zeros(0, np.uint32), *(_unpacked(r["packed"], r["n"]) for r in rows if r["part"] is not None)])
    texts = [r for r in rows if r["part"] is None]
    counts = np.concatenate([np.zeros(1, np.uint32), *(_unpacked(a["counts"], a["n"]) for a in answers)])
    flat = np.concatenate([np.zeros(0, np.uint32), *(_unpacked(a["ids"], a["n_ids"]) for a in answers)]).astype(np.int32)
    words = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(flat)).take(pa.array(np.argsort(order)))
    found = words.take(pa.array(np.concatenate([np.zeros(0, np.uint32), *(_unpacked(r["packed"], r["n"]) for r in texts)])))
    ends = found.offsets.to_numpy()[np.cumsum([0, *(r["n"] for r in texts)])]
    return pa.table({"doc_id": pa.array([r["doc_id"] for r in texts], pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())})


def _kept_by_block(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Write ``rows`` bucketed by block, so that what joins them later moves to them and they stay where they are."""
    folder, spark = work_folder(rows.sparkSession, "words"), rows.sparkSession
    if folder is None:
        return rows.cache()
    name = "words_" + uuid.uuid4().hex
    rows.write.format("parquet").bucketBy(n_buckets, "block").option("path", f"{folder}/blocks").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its name only: the files are the checkpoint folder's
    return table


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row of ``docs(doc_id, text)``: the token ids of its whole text.

    The ids are those that the tokenizer gives for the text, without special
    tokens around it; a special token's own text is that token. Null and empty
    texts have no ids. Rows that repeat an id, or have none, are encoded like
    others; other columns are ignored. ``definition`` is the text of a
    tokenizer file, see ``read_tokenizer``.

    The word table is cut into parts by a checksum of the word, a few per
    partition of ``docs``, so a part keeps its size as the texts grow.
    """
    vocabulary, n_tasks, block_words = Vocabulary(definition), max(2, docs.rdd.getNumPartitions()), BLOCK_WORDS
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _numbered(batches, vocabulary, 4 * n_tasks, block_words), "block long, doc_id long, part int, n int, size int, packed binary")
    blocks = _kept_by_block(blocks, n_tasks)
    answers = blocks.where("part >= 0").select("block", "part", "size", "packed").groupBy("part").applyInArrow(
        lambda part: _encoded(part, definition), "block long, part int, n int, n_ids int, counts binary, ids binary")
    own = blocks.where("part IS NULL OR part < 0").select("block", "doc_id", "part", "n", "packed")
    return own.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_placed, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that the token ids of ``encoded(ids, ...)`` stand for.

    Ids are looked up in the table of pieces, which is as large as the
    vocabulary and kept by every task. Special tokens give their text, unknown
    ids nothing, and bytes that are not UTF-8 the replacement character. A null
    or empty array gives an empty text.
    """

    def decode(batches):
        pieces = _pieces(definition).cast(pa.large_binary())
        for batch in (b.slice(i, CHUNK_TEXTS) for b in batches for i in range(0, b.num_rows, CHUNK_TEXTS)):
            ids = batch["ids"]
            flat, counts = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            known = (flat >= 0) & (flat < len(pieces))
            found = pieces.take(pa.array(np.where(known, flat, len(pieces) - 1)))
            offsets = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
            data = memoryview(found.buffers()[2] or b"")
            ends = offsets[np.concatenate(([0], np.cumsum(counts)))].tolist()
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every whole text of ``documents``, with digests of its ids and of the text decoded from them."""
    definition = read_tokenizer()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
