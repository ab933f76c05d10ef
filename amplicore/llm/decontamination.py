"""Find passages of benchmark items in training documents by winnowed word hashes.

Of every ten consecutive words of an item the one with the smallest hash is
kept as a fingerprint. The hash puts long words first, as they are rare. A
passage of ten words that a document shares with an item therefore holds a
fingerprint of the item; documents keep all their words, so they need no
windows of their own. Words are joined to fingerprints, and each hit is
extended word by word to see whether ten words in a row agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Consecutive words that count as a leak.
WINDOW = 10
#: Everything but ASCII digits, ASCII letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def _hash(word: Column) -> Column:
    # lower() also folds letters beyond ASCII; hits are compared again with A-Z folded only
    return F.xxhash64(F.lower(word))


def _fingerprints(items: DataFrame) -> DataFrame:
    """Rows (item, item_at, key): the kept word of every window of ``items(item, item_words)``; a shorter item is one window."""
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(F.size("item_words") - WINDOW, F.lit(0)))))
    order = F.transform(F.slice("item_words", F.col("start") + 1, WINDOW), lambda w, i: F.struct((-F.length(w)).alias("length"), _hash(w).alias("key"), i.alias("i")))
    return starts.select("item", "start", F.array_min(order).alias("least")).select(
        "item", (F.col("start") + F.col("least.i")).alias("item_at"), F.col("least.key").alias("key")).distinct()


def _agreeing(offsets: range) -> Column:
    """How many of the words at ``offsets`` from a hit, taken in turn, agree before the first that doesn't."""
    def agree(o: Column) -> Column:
        ours, theirs = F.get("words", F.col("at") + o), F.get("item_words", F.col("item_at") + o)
        return F.coalesce(F.translate(ours, UPPER, LOWER) == F.translate(theirs, UPPER, LOWER), F.lit(False))

    first = F.array_position(F.transform(F.array(*map(F.lit, offsets)), agree), False)
    return F.when(first == 0, len(offsets)).otherwise(first - 1).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids) for every ``doc_id`` of ``docs(doc_id, text)``.

    ``n_hit`` counts the words inside any ten consecutive words of an item of
    ``benchmark(item_id, text)``; an item of fewer words must occur whole.
    ``item_ids`` lists the items found, each once; it is null without hits.
    Null and wordless texts have no words and no hits, on either side; a null
    ``item_id`` still marks words but isn't listed. A row with a null
    ``doc_id`` has its words counted but can't be traced to hits. Other
    columns are ignored.
    """
    folder, docs = work_folder(docs.sparkSession, "decontamination"), docs.select("doc_id", "text")
    items = materialize(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", _words("text").alias("item_words"))
                        .where(F.size("item_words") > 0), folder, "items")
    index = materialize(_fingerprints(items), folder, "index")  # written, so that its true size decides how it is joined
    words = docs.select("doc_id", _words("text").alias("words"))
    words = words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    words = words.select("doc_id", "n_words", "at", F.coalesce(_hash(F.col("word")), F.xxhash64("doc_id")).alias("key"))
    # the first word of a document stays without a hit, too, and brings its word count along
    seen = materialize(words.join(index, "key", "left").where("item IS NOT NULL OR coalesce(at, 0) = 0"), folder, "seen")
    hits = materialize(seen.where("item IS NOT NULL AND at IS NOT NULL").select("doc_id", "at", "item", "item_at"), folder, "hits")

    # one row per document, so that its text is split once for all its hits
    near = hits.groupBy("doc_id").agg(F.collect_list(F.struct("at", "item", "item_at")).alias("hits")).join(docs, "doc_id")
    near = near.select("doc_id", "hits", _words("text").alias("words")).select("doc_id", "words", F.inline("hits")).join(items, "item")
    beside = [F.lower(F.get("words", F.col("at") + o)) == F.lower(F.get("item_words", F.col("item_at") + o)) for o in (-1, 1)]
    near = near.where((F.size("item_words") == 1) | beside[0] | beside[1])
    near = near.select("doc_id", "item_id", "at", F.least(F.size("item_words"), F.lit(WINDOW)).alias("needed"),
                       _agreeing(range(-1, -WINDOW, -1)).alias("before"), _agreeing(range(WINDOW)).alias("after"))
    # written before it is filtered: a pushed-down filter would split the text again for every word it compares
    near = materialize(near, folder, "near").where("after > 0 AND before + after >= needed")
    spans = near.select("doc_id", "item_id", F.explode(F.sequence(F.col("at") - F.col("before"), F.col("at") + F.col("after") - 1)).alias("word"))
    leaks = spans.groupBy("doc_id").agg(F.size(F.collect_set("word")).cast("long").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    totals = seen.where("coalesce(at, 0) = 0").select("doc_id", F.greatest("n_words", F.lit(0)).alias("n_words")).distinct()
    return totals.join(leaks, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "item_ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every row of ``documents``: words hit, items found and a digest of their ids."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return hits.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.sort_array(ids), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents without any benchmark passage, with all their columns."""
    leaks = benchmark_hits(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("leaked_id"))
    leaks = materialize(leaks, work_folder(docs.sparkSession, "decontamination"), "leaks")
    return docs.join(leaks, docs["doc_id"] == leaks["leaked_id"], "left_anti")
