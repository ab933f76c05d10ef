"""Archive document parsing on made-up XML: odd bodies, lone attributes, refetches."""

from __future__ import annotations

import datetime as dt

from amplicore.sources import documents as docs

T0, T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1), dt.datetime(2021, 1, 1)

SAMPLE_OLD = ("<?xml version='1.0'?><SAMPLE_SET><SAMPLE accession='ERS1'><TITLE>old</TITLE>"
              "<SAMPLE_NAME><TAXON_ID>9606</TAXON_ID></SAMPLE_NAME></SAMPLE></SAMPLE_SET>")
SAMPLE_NEW = ("<SAMPLE_SET><SAMPLE accession='ERS1'><TITLE>Gut &amp; stool</TITLE>"
              "<SAMPLE_NAME><TAXON_ID>9606</TAXON_ID><SCIENTIFIC_NAME>human gut</SCIENTIFIC_NAME></SAMPLE_NAME>"
              "<SAMPLE_ATTRIBUTES><SAMPLE_ATTRIBUTE><TAG>depth (m)</TAG><VALUE>1,5 </VALUE></SAMPLE_ATTRIBUTE>"
              "<SAMPLE_ATTRIBUTE><TAG>Host Age</TAG></SAMPLE_ATTRIBUTE></SAMPLE_ATTRIBUTES></SAMPLE></SAMPLE_SET>")
SAMPLE_TRUNCATED = "<SAMPLE_SET><SAMPLE accession='ERS1'><TITLE>cut"
EXPERIMENT = ("<EXPERIMENT_SET><EXPERIMENT accession='ERX1'><TITLE>amplicon</TITLE><EXPERIMENT_ATTRIBUTES>"
              "<EXPERIMENT_ATTRIBUTE><TAG>target_gene</TAG><VALUE>16S </VALUE></EXPERIMENT_ATTRIBUTE>"
              "</EXPERIMENT_ATTRIBUTES></EXPERIMENT></EXPERIMENT_SET>")
STUDY_LINE = ("PRJ1\tERP1\t<STUDY alias='my study'><IDENTIFIERS><PRIMARY_ID>ERP1</PRIMARY_ID>"
              "<SECONDARY_ID>PRJ1</SECONDARY_ID></IDENTIFIERS><DESCRIPTOR><STUDY_TITLE>T &lt;1&gt;</STUDY_TITLE>"
              "<ABSTRACT>abs</ABSTRACT></DESCRIPTOR></STUDY>\textra")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "accession string, doc_kind string, fetched_at timestamp, xml string")


def test_sample_and_experiment_items(spark):
    d = _docs(spark, [("ERS1", "sample", T0, SAMPLE_OLD), ("ERS1", "sample", T1, SAMPLE_NEW),
                      ("ERS1", "sample", T2, SAMPLE_TRUNCATED), ("ERS2", "sample", T0, "<html>error</html>"),
                      ("ERX1", "experiment", T0, EXPERIMENT)])
    items = [(r["pos"], r["field"], r["value"]) for r in
             docs.parse_sample_documents(d).orderBy("accession", "pos").collect()]
    assert items == [(0, "sample_title_specific", "Gut & stool"), (1, "taxon_id", "9606"),
                     (2, "scientific_name", "human gut"), (3, "depth__leftparen_m_rightparen_", "1,5 "),
                     (4, "host_age", "not provided")]
    exp = [(r["field"], r["value"], r["level"]) for r in docs.parse_experiment_documents(d).orderBy("pos").collect()]
    assert exp == [("experiment_title_specific", "amplicon", "prep"), ("target_gene", "16S ", "prep")]


def test_study_fragment_line(spark):
    d = _docs(spark, [("ERP1", "study", T0, STUDY_LINE)])
    r = docs.parse_study_documents(d).collect()[0]
    assert (r["kind"], r["alias"], r["primary_id"], r["secondary_id"], r["title"], r["abstract"], r["description"]) \
        == ("study", "my study", "ERP1", "PRJ1", "T <1>", "abs", None)


# made-up validation templates
TEMPLATE = """scientific_name:
  type: string
  default: human gut metagenome
  required: true
elevation:
  anyof:
    - type: string
      allowed: [not collected, not provided]
    - type: number
      min: '-413.0'
      max: '8848'
  default: 193
  required: true
host_age:
  type: number
  min_exclusive: '0'
"""


def test_load_templates(spark):
    from amplicore.sources.templates import load_templates, template_file_report

    t = spark.createDataFrame([("a.yml", TEMPLATE), ("b.yml", "key: [unclosed"), ("c.yml", "  ")],
                              "template_file string, yaml_text string")
    rules = {(r["field"], r["branch"]): r for r in load_templates(t).collect()}
    assert set(rules) == {("scientific_name", 0), ("elevation", 1), ("elevation", 2), ("host_age", 0)}
    assert rules[("elevation", 1)]["allowed"] == ["not collected", "not provided"]
    assert (rules[("elevation", 2)]["min"], rules[("elevation", 2)]["max"]) == (-413.0, 8848.0)
    assert rules[("elevation", 2)]["default"] == "193" and rules[("elevation", 2)]["required"] is True
    assert rules[("host_age", 0)]["min_exclusive"] == 0.0
    assert {r["template_key"] for r in rules.values()} == {"human gut metagenome"}
    report = {r["template_file"]: r["status"] for r in template_file_report(t).collect()}
    assert report == {"b.yml": "unreadable", "c.yml": "empty"}
