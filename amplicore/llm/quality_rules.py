"""Accept or reject documents by a learned decision list over simple text statistics.

The rules are learned by sequential covering: a rule grows one threshold
condition at a time, each the best of all candidates by information gain on
two thirds of the labelled documents; its last conditions are pruned while
that helps on the other third; what it covers is set aside and the next rule
starts. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
#: A document with fewer words, or with a larger share of words in repeated three-word windows, is always rejected.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Shares of a document that rules may test; each is a SQL expression over the columns of ``text_statistics``.
FEATURES = {
    "word_length": "word_chars / n_words", "symbols_per_word": "n_symbols / n_words", "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words", "capitals": "n_capitals / word_chars", "exclamations": "n_exclamations / n_words",
}
#: Candidate thresholds per feature, most rules and conditions, and the least precision of a rule on either part of the labels.
CUTS, MAX_RULES, MAX_CONDITIONS, MIN_PRECISION = 32, 8, 3, 0.95


def _count(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts of words, characters, symbols and repetitions for every row of ``docs(doc_id, text)``.

    The columns are n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals and n_exclamations. A null or blank text has
    zeros; other columns are ignored. The result is written before it is
    returned: a filter pushed into these expressions would count again for
    every word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", text.alias("_text")).withColumn("_words", F.array_remove(F.split(F.btrim("_text", F.lit(WHITE_SPACE)), r"[ \t-\r]+"), ""))
    df = df.withColumn("_windows", F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                                           1, F.greatest(F.size("_words") - 2, F.lit(0))))
    # only texts that repeat a window have their windows sorted with positions, so that equal ones are neighbours
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"])), lambda x: x["i"])))
    new_words = F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3))))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    df = df.withColumn("_lines", lines)
    counts = df.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count("_text", "#*$%&|<>"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        "n_capitals": _count("_text", r"\p{Lu}"), "n_exclamations": _count("_text", "!"),
    }).drop("_text", "_words", "_windows", "_sorted", "_starts", "_lines")
    return materialize(counts, work_folder(docs.sparkSession, "quality-rules"), "statistics")


def base_failed() -> Column:
    """Whether a document has too few words or repeats itself too much, whatever was learned."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[str]:
    """Learn ordered rules that reject documents from ``labels(doc_id, quality)``; 0 is bad and 1 is good.

    Returns SQL conditions over the columns of ``text_statistics``. Documents
    that fail the base checks and labels that are neither 0 nor 1 are left
    out; without any bad document there is no rule. All counts are made by
    Spark over all labelled documents; thresholds are approximate quantiles
    of the bad documents and the good ones.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    left = statistics.where(~base_failed()).join(known, "doc_id").select(
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"), F.col("bad").cast("int").alias("bad"), *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()])
    left = materialize(left, work_folder(statistics.sparkSession, "quality-rules"), "labelled")
    quantiles = left.groupBy("bad").agg(*[F.percentile_approx(f, [k / CUTS for k in range(1, CUTS)], 1000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({x for row in quantiles for x in row[f]}) for f in FEATURES}
    # the number of thresholds that a value reaches, so that one count per feature and number tells what any threshold covers
    reached = F.array(*[F.size(F.filter(F.array(*map(F.lit, cuts[f])).cast("array<double>"), _at_most(f))) for f in FEATURES])
    left = materialize(left.withColumn("reached", reached), work_folder(statistics.sparkSession, "quality-rules"), "reached")

    rules: list[str] = []
    while len(rules) < MAX_RULES:
        rule = _prune(left, _grow(left, cuts))
        if not rule:
            break
        rules.append(" AND ".join(rule))
        left = left.where(f"NOT ({rules[-1]})")
    expand = lambda rule: reduce(lambda r, f: r.replace(f"`{f}`", f"({FEATURES[f]})"), FEATURES, rule)
    return [expand(r) for r in rules]


def _at_most(feature: str):
    return lambda cut: cut <= F.col(feature)


def _grow(left: DataFrame, cuts: dict[str, list[float]]) -> list[str]:
    """Add the condition with the highest gain until the rule covers no good document."""
    rule: list[str] = []
    while len(rule) < MAX_CONDITIONS:
        covered = left.where("grows").where(" AND ".join(rule) or "true")
        counts = covered.select("bad", F.posexplode("reached").alias("feature", "n")).groupBy("feature", "n").agg(F.sum("bad"), F.count("*")).collect()
        total = [(b, n - b) for f, _, b, n in counts if f == 0]
        bad, good = sum(x[0] for x in total), sum(x[1] for x in total)
        if not bad or not good:
            break
        best = (1e-9, "")
        for k, f in enumerate(FEATURES):
            for i, cut in enumerate(cuts[f]):
                above = [(b, n - b) for g, reached, b, n in counts if g == k and reached > i]
                b, g = sum(x[0] for x in above), sum(x[1] for x in above)
                best = max(best, (_gain(b, g, bad, good), f"`{f}` >= {cut!r}D"), (_gain(bad - b, good - g, bad, good), f"`{f}` < {cut!r}D"))
        if not best[1]:
            break
        rule.append(best[1])
    return rule


def _prune(left: DataFrame, rule: list[str]) -> list[str]:
    """Drop last conditions while the rest does no worse on the held-out labels; an imprecise rule is dropped whole."""
    if not rule:
        return []
    heads = [" AND ".join(rule[:k]) for k in range(1, len(rule) + 1)]
    row = left.agg(*[F.coalesce(F.sum(F.when(F.expr(f"({h}) AND {part}"), value)), F.lit(0)) for h in heads for part in ("grows", "NOT grows")
                     for value in (F.col("bad"), 1 - F.col("bad"))]).first()
    scored = []
    for k in range(len(heads)):
        grown_bad, grown_good, bad, good = row[4 * k:4 * k + 4]
        if grown_bad + bad and min(grown_bad / max(1, grown_bad + grown_good), (bad + 1) / (bad + good + 1)) >= MIN_PRECISION:
            scored.append(((bad - good) / max(1, bad + good), bad, -k))
    return rule[:1 - max(scored)[2]] if scored else []


def rejected(rules: list[str]) -> Column:
    """The number of the first rule that rejects a document, 0 if it fails the base checks; null keeps it."""
    return reduce(lambda case, rule: case.when(F.expr(rule[1]), rule[0]), enumerate(rules, 1), F.when(base_failed(), 0))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every row of ``documents``, by rules learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = text_statistics(docs)
    rule = rejected(learn_rules(statistics, read_table(spark, data_dir, "labels")))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
                             rule.isNull().alias("kept"), rule.alias("rule"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that no rule rejects, with all their columns; a rejected ``doc_id`` loses all its rows."""
    folder = work_folder(docs.sparkSession, "quality-rules")
    statistics = text_statistics(docs)
    bad = materialize(statistics.where(rejected(learn_rules(statistics, labels)).isNotNull()).select(F.col("doc_id").alias("bad_id")), folder, "rejected")
    return docs.join(bad, docs["doc_id"] == bad["bad_id"], "left_anti")
