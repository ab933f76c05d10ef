"""Archive XML documents (sample, experiment, study, project) as rows.

Bodies arrive as text, some empty, truncated or error pages, and one
accession may be fetched several times. A body is *usable* when it has the
document's root element with the expected child and both are closed; the
latest usable body of each accession wins. Extraction uses JVM regular
expressions over the simple, fixed archive layout, so it stays inside
whole-stage code generation and never ships bodies to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicore.functions.text import decode_xml_entities, first_match, scrub

_PROLOG = r"^\s*(<\?xml[^>]*\?>\s*)?"

#: A complete document of each kind: root element holding the entity.
USABLE_PATTERNS = {
    "sample": _PROLOG + r"<SAMPLE_SET[^>]*>.*<SAMPLE[ >].*</SAMPLE>\s*</SAMPLE_SET>\s*$",
    "experiment": _PROLOG + r"<EXPERIMENT_SET[^>]*>.*<EXPERIMENT[ >].*</EXPERIMENT>\s*</EXPERIMENT_SET>\s*$",
    "study": _PROLOG + r"<STUDY_SET[^>]*>.*<STUDY[ >].*</STUDY>\s*</STUDY_SET>\s*$",
    "project": _PROLOG + r"<PROJECT_SET[^>]*>.*<PROJECT[ >].*</PROJECT>\s*</PROJECT_SET>\s*$",
}

#: A bare study element cut from a tab-separated line.
STUDY_FRAGMENT = r"(<STUDY[ >].*?</STUDY>)"

NOT_PROVIDED = "not provided"


def _dotall(pattern: str) -> str:
    return "(?s)" + pattern


def latest_usable(docs: DataFrame, kind: str, body: Column | None = None) -> DataFrame:
    """``(accession, xml)``: the latest-fetched usable body per accession.

    ``max_by`` is a partial aggregate, so only one body per accession and
    partition crosses the shuffle. Copies share ``fetched_at`` and are equal.
    """
    text = body if body is not None else F.col("xml")
    usable = (docs.where(F.col("doc_kind") == kind)
              .select("accession", "fetched_at", text.alias("xml"))
              .where(F.col("xml").rlike(_dotall(USABLE_PATTERNS.get(kind, ".*")))
                     if body is None else F.col("xml").isNotNull()))
    return (usable.groupBy("accession")
            .agg(F.max_by("xml", "fetched_at").alias("xml")))


def _attribute_items(xml: Column, element: str) -> Column:
    """Array of ``(tag, value)`` structs for each ``<element>`` block."""
    blocks = F.regexp_extract_all(xml, F.lit(_dotall(f"<{element}>(.*?)</{element}>")), 1)
    return F.transform(blocks, lambda b: F.struct(
        decode_xml_entities(F.regexp_extract(b, r"(?s)<TAG>([^<]*)</TAG>", 1)).alias("tag"),
        F.when(b.rlike("<VALUE>"),
               decode_xml_entities(F.regexp_extract(b, r"(?s)<VALUE>([^<]*)</VALUE>", 1)))
         .otherwise(F.lit(NOT_PROVIDED)).alias("value"),
    ))


def _title_items(xml: Column, field: str) -> Column:
    titles = F.regexp_extract_all(xml, F.lit(r"(?s)<TITLE>([^<]*)</TITLE>"), 1)
    return F.transform(F.slice(titles, 1, 1), lambda t: F.struct(
        F.lit(field).alias("tag"), decode_xml_entities(t).alias("value")))


def _name_items(xml: Column) -> Column:
    block = F.regexp_extract(xml, r"(?s)<SAMPLE_NAME>(.*?)</SAMPLE_NAME>", 1)
    child = r"<([A-Za-z_][A-Za-z0-9_.-]*)>([^<]*)</\1>"
    names = F.regexp_extract_all(block, F.lit(child), 1)
    values = F.regexp_extract_all(block, F.lit(child), 2)
    return F.transform(F.arrays_zip(names.alias("n"), values.alias("v")), lambda z: F.struct(
        z["n"].alias("tag"), decode_xml_entities(z["v"]).alias("value")))


def _long_rows(items: DataFrame, level: str, title_field: str) -> DataFrame:
    exploded = items.select("accession", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "accession",
        F.col("pos").cast("int"),
        F.when(F.col("item.tag") == title_field, F.col("item.tag"))
         .otherwise(scrub(F.lower(F.col("item.tag")))).alias("field"),
        F.col("item.value").alias("value"),
        F.lit(level).alias("level"),
    )


def parse_sample_documents(docs: DataFrame) -> DataFrame:
    """Long sample attributes ``(accession, pos, field, value, level='sample')``.

    Items in document order: the title as ``sample_title_specific``, each
    ``SAMPLE_NAME`` child, then each ``SAMPLE_ATTRIBUTE``. Field names are
    lower-cased and scrubbed once; a missing VALUE reads ``not provided``.
    """
    usable = latest_usable(docs, "sample")
    items = usable.select("accession", F.concat(
        _title_items(F.col("xml"), "sample_title_specific"),
        _name_items(F.col("xml")),
        _attribute_items(F.col("xml"), "SAMPLE_ATTRIBUTE"),
    ).alias("items"))
    return _long_rows(items, "sample", "sample_title_specific")


def parse_experiment_documents(docs: DataFrame) -> DataFrame:
    """Long prep-level attributes ``(accession, pos, field, value, level='prep')``."""
    usable = latest_usable(docs, "experiment")
    items = usable.select("accession", F.concat(
        _title_items(F.col("xml"), "experiment_title_specific"),
        _attribute_items(F.col("xml"), "EXPERIMENT_ATTRIBUTE"),
    ).alias("items"))
    return _long_rows(items, "prep", "experiment_title_specific")


def raw_tags(docs: DataFrame, kinds: tuple[str, ...] = ("sample", "experiment")) -> DataFrame:
    """Distinct raw TAG texts of the usable documents of the given kinds."""
    parts = []
    for kind in kinds:
        element = "SAMPLE_ATTRIBUTE" if kind == "sample" else "EXPERIMENT_ATTRIBUTE"
        usable = latest_usable(docs, kind)
        parts.append(usable.select(F.explode(_attribute_items(F.col("xml"), element)).alias("i"))
                     .select(F.col("i.tag").alias("tag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _study_body(kind: str) -> Column:
    xml = F.col("xml")
    if kind == "project":
        return F.when(xml.rlike(_dotall(USABLE_PATTERNS["project"])), xml)
    fragment = F.regexp_extract(xml, _dotall(STUDY_FRAGMENT), 1)
    return (F.when(xml.rlike(_dotall(USABLE_PATTERNS["study"])), xml)
             .when(fragment != "", fragment))


def _text(xml: Column, tag: str) -> Column:
    return decode_xml_entities(first_match(xml, rf"(?s)<{tag}>([^<]*)</{tag}>"))


def parse_study_documents(docs: DataFrame) -> DataFrame:
    """One row per study or project accession with ids, alias and texts.

    A study body is a full ``STUDY_SET`` document or a line holding a bare
    ``<STUDY>`` fragment, which is cut out. ``STUDY_X`` items win over bare
    ``X`` items; absent items are null.
    """
    frames = []
    for kind in ("study", "project"):
        usable = latest_usable(docs, kind, body=_study_body(kind))
        element = "STUDY" if kind == "study" else "PROJECT"
        xml = F.col("xml")
        frames.append(usable.select(
            "accession",
            F.lit(kind).alias("kind"),
            decode_xml_entities(F.coalesce(
                first_match(xml, rf"<{element}\b[^>]*\balias=\"([^\"]*)\""),
                first_match(xml, rf"<{element}\b[^>]*\balias='([^']*)'"))).alias("alias"),
            _text(xml, "PRIMARY_ID").alias("primary_id"),
            _text(xml, "SECONDARY_ID").alias("secondary_id"),
            F.coalesce(_text(xml, "STUDY_TITLE"), _text(xml, "TITLE")).alias("title"),
            F.coalesce(_text(xml, "STUDY_ABSTRACT"), _text(xml, "ABSTRACT")).alias("abstract"),
            F.coalesce(_text(xml, "STUDY_DESCRIPTION"), _text(xml, "DESCRIPTION")).alias("description"),
        ))
    return frames[0].unionByName(frames[1])
