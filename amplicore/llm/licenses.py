"""Recognise licences in documents by the sentences that name or make them up.

Sentences are normalised and mapped to the identifiers of all known licence
sentences in them; the identifiers of a document, in order, are matched against
licence rules, the first fitting rule at each place winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.sources.tables import read_table

#: Known sentences: identifier and pattern over the normalised sentence (lower case, words and dots separated by single spaces).
SENTENCES = {
    "apache2-ref": r"apache license,? version 2", "mit-ref": r"\bmit license", "cc-by-nc4": r"\bcc by nc 4", "cc-by4": r"\bcc by 4",
    "lgpl3": r"lesser general public license.*version 3", "agpl3": r"affero general public license.*version 3",
    "gpl3": r"gnu general public license.*version 3", "gpl2": r"gnu general public license.*version 2", "mpl2": r"mozilla public license,? (v|version )2",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy", "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "as-is": r"(software|program) is provided.* as is", "isc-grant": r"permission to use, copy, modify, and or distribute this software for any purpose",
    "bsd-use": r"redistribution and use in source and binary forms", "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce", "bsd-names": r"neither the name of",
}
#: What ``.*`` stands for in these patterns: as little as possible, and not the name of another licence with its own version.
BETWEEN = r"(?:(?!(?:apache|public) license).)*?"
#: Licences by the sequence of their sentences; earlier rules win, so longer sequences stand before their parts.
RULES = {
    "mit-grant mit-notice as-is": "MIT", "mit-grant mit-notice": "MIT", "isc-grant as-is": "ISC", "isc-grant": "ISC",
    "bsd-use bsd-source bsd-binary bsd-names": "BSD-3-Clause", "bsd-use bsd-source bsd-binary": "BSD-2-Clause",
    "apache2-ref": "Apache-2.0", "mit-ref": "MIT", "cc-by-nc4": "CC-BY-NC-4.0", "cc-by4": "CC-BY-4.0", "agpl3": "AGPL-3.0", "lgpl3": "LGPL-3.0",
    "gpl3": "GPL-3.0", "gpl2": "GPL-2.0", "mpl2": "MPL-2.0",
}
#: A sentence with one of these words that no pattern knows is counted as unknown.
CUES = r"\blicen[sc]|\bcopyright\b|\bredistribut|\bwarrant(y|ies)\b"


def _identifiers(sentence: Column) -> Column:
    """Identifiers of all patterns that match a sentence, by where the match ends; "unknown" if only a cue is there."""
    def found(name: str, pattern: str) -> Column:
        pattern = F.lit(pattern.replace(".*", BETWEEN))
        end = F.regexp_instr(sentence, pattern) + F.length(F.regexp_substr(sentence, pattern))
        return F.when(F.regexp_like(sentence, pattern), F.struct(end.alias("end"), F.lit(name).alias("name")))

    known = F.array_sort(F.array_compact(F.array(*[found(*known) for known in SENTENCES.items()])))
    unknown = F.array_compact(F.array(F.when(sentence.rlike(CUES), "unknown")))
    return F.when(F.size(known) > 0, F.transform(known, lambda k: k["name"])).otherwise(unknown)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Return (doc_id, licenses, sentences, n_unknown) for every row of ``docs(doc_id, text)``.

    ``licenses`` are distinct names in order of appearance, ``sentences`` the
    identifiers found, ``n_unknown`` the licence-like sentences that no
    pattern knows. Without any, and for null texts, the arrays are empty.
    Other columns are ignored.
    """
    # most texts have neither a cue nor the beginning of a known sentence and aren't split
    begins = [pattern.split(".*")[0].replace(" ", r"[^\p{L}\p{N},.]+") for pattern in SENTENCES.values()]
    text = F.when(F.lower("text").rlike("|".join([CUES, *begins])), F.lower("text"))
    sentences = docs.select("doc_id", F.split(text, r"[.!?](?=\s|$)|\n\s*\n|(?<=[.!?])\n").alias("sentences"))
    plain = F.transform("sentences", lambda s: F.regexp_replace(s, r"[^\p{L}\p{N},.]+", " "))
    ids = sentences.select("doc_id", F.coalesce(F.flatten(F.transform(plain, _identifiers)), F.array().cast("array<string>")).alias("sentences"))
    rule = F.concat(F.lit("(?<![^ ])("), F.lit("|".join(RULES)), F.lit(")(?![^ ])"))
    names = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])
    found = F.transform(F.regexp_extract_all(F.array_join("sentences", " "), rule, F.lit(1)), lambda r: names[r])
    return ids.select("doc_id", F.array_distinct(found).alias("licenses"), "sentences", F.size(F.filter("sentences", lambda s: s == "unknown")).alias("n_unknown"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every row of ``documents``."""
    return find_licenses(read_table(spark, data_dir, "documents"))
