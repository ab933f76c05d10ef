"""Feature-table jobs: read, reshape, subset, trace and export feature tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose
purpose includes files write them under the folder named by the session
setting ``amplicore.output.dir`` when it is set (see
:mod:`amplicore.session`); the returned rows do not depend on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.operators import features as feat
from amplicore.operators import taxonomy as tax
from amplicore.operators.phylogeny import SampleSpans, compare_groups, distance_pairs
from amplicore.operators.sheets import tsv_cell, write_named_files
from amplicore.plans.importer import SAMPLE_ATTRS_CTE, SAMPLES_CTE
from amplicore.plans.sql_fragments import (
    CELLS_CTE, METADATA_CTE, SOURCES_CTE, TRACED_CTE, bool_sql, number_sql)
from amplicore.session import output_dir
from amplicore.sources import documents as docs_src
from amplicore.sources.features import (
    feature_axis, is_source, read_feature_tables, read_sample_metadata, sample_axis, source_samples)
from amplicore.sources.tables import read_table

OTU_HEADER = "#OTU ID"


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_tables(read_table(spark, data_dir, "otu_counts"))


def assign_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage of every feature of the tables that the reference tree places."""
    tree = read_table(spark, data_dir, "placement_tree")
    features = cells(spark, data_dir).select(F.col("feature_id").alias("seq_id")).distinct()
    placements = features.join(tree.select("node_id", F.col("seq").alias("seq_id")), "seq_id")
    lineage = F.regexp_replace(F.trim("lineage"), r"\s*;\s*", tax.RANK_SEPARATOR)
    tips = tree.where(F.col("lineage").isNotNull()).select("node_id", lineage.alias("lineage"))
    return tax.assign_taxonomy(placements, tree.select("node_id", "parent_id"), tips)


def phylogenetic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch length spanned by the features of every sample."""
    return SampleSpans(cells(spark, data_dir), read_table(spark, data_dir, "placement_tree")).diversity()


def unifrac_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the spanned branches that only one of two samples has, for every two samples of a table."""
    return distance_pairs(SampleSpans(cells(spark, data_dir), read_table(spark, data_dir, "placement_tree")).distance_blocks())


def compare_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether hosts with the same diet have communities closer to each other than to those with another, per table."""
    groups = metadata(spark, data_dir).where(~is_source(F.col("sample_source")) & F.col("diet_composition").isNotNull()).select(
        "table_id", F.col("sample_name").alias("sample_id"), F.col("diet_composition").alias("label"))
    return compare_groups(SampleSpans(cells(spark, data_dir), read_table(spark, data_dir, "placement_tree")), groups)


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sample_metadata(read_table(spark, data_dir, "sample_metadata"))


def traced(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.trace_diet_features(cells(spark, data_dir), metadata(spark, data_dir))


# ----------------------------------------------------------------- writers

def write_cells(cell_rows: DataFrame, path: str) -> None:
    """Store cells as Parquet partitioned by table."""
    (cell_rows.repartition("table_id").write
     .partitionBy("table_id").parquet(path))


def matrix_lines(cell_rows: DataFrame, samples: DataFrame, features: DataFrame) -> DataFrame:
    """``(file_name, line_ord, line)`` of one ``#OTU ID`` matrix per table.

    Columns are the table's samples in byte order, rows its features in byte
    order; absent cells print as 0.0. Headers are built per table with an
    aggregate over the sample axis and joined back, so no table's rows meet
    on the driver.
    """
    sample_list = samples.groupBy("table_id").agg(F.array_sort(F.collect_list("sample_id")).alias("ids"))
    per_feature = (features.join(cell_rows, ["table_id", "feature_id"], "left")
                   .groupBy("table_id", "feature_id")
                   .agg(F.map_from_entries(F.collect_list(
                       F.when(F.col("sample_id").isNotNull(), F.struct("sample_id", "value")))).alias("m")))
    body = per_feature.join(sample_list, "table_id").select(
        "table_id", F.col("feature_id").alias("line_ord"),
        F.concat_ws("\t", F.array(tsv_cell(F.col("feature_id"))), F.transform(
            "ids", lambda s: F.coalesce(F.element_at("m", s), F.lit(0.0)).cast("string"))).alias("line"))
    header = sample_list.select(
        "table_id", F.lit("").alias("line_ord"),
        F.concat_ws("\t", F.array(F.lit(OTU_HEADER)), F.transform("ids", tsv_cell)).alias("line"))
    return (body.unionByName(header)
            .select(F.concat(F.col("table_id"), F.lit(".tsv")).alias("file_name"), "line_ord", "line"))


# -------------------------------------------------------------------- jobs

def read_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells; with an output folder, cells and both axes are stored."""
    out = cells(spark, data_dir)
    target = output_dir(spark, "read_feature_tables")
    if target:
        write_cells(out, os.path.join(target, "cells"))
        sample_axis(out, metadata(spark, data_dir)).write.parquet(
            os.path.join(target, "sample_axis"))
        feature_axis(out).write.parquet(os.path.join(target, "feature_axis"))
    return out.select("table_id", "feature_id", "sample_id", "value")


def read_sample_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata(spark, data_dir).select(
        "table_id", "sample_name", "sample_source", "diet_composition", "t1d", "t1d_bool",
        "antibiotics_bool", "age_num", "body_mass_num")


def union_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sheets stacked with document-derived sample attributes."""
    from amplicore.operators.importer import pivot_attributes

    sheets = metadata(spark, data_dir).select(
        "sample_name", "table_id", "sample_type", "host_subject_id", "age", "collection_date")
    docs = read_table(spark, data_dir, "xml_documents")
    fields = ["sample_type", "host_subject_id", "age", "collection_date", "latitude", "longitude", "sex"]
    attrs = pivot_attributes(docs_src.parse_sample_documents(docs), fields,
                             accessions=docs_src.latest_usable(docs, "sample"))
    out = feat.union_metadata(sheets, attrs.withColumnRenamed("accession", "sample_name"))
    return out.select("sample_name", "table_id", "sample_type", "host_subject_id", "age",
                      "collection_date", "latitude", "longitude", "sex")


def filter_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose description contains 'feces'."""
    return (feat.filter_metadata(metadata(spark, data_dir), "description", contains="feces")
            .select("table_id", "sample_name", "description"))


def find_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample attribute fields starting with 'host'."""
    attrs = docs_src.parse_sample_documents(read_table(spark, data_dir, "xml_documents"))
    return feat.find_fields(attrs, "^host")


def rekey_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rekey_samples(cells(spark, data_dir), 6)


def subset_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells without the food samples."""
    food = source_samples(metadata(spark, data_dir))
    return (feat.subset_samples(cells(spark, data_dir), food, negate=True)
            .select("table_id", "feature_id", "sample_id", "value"))


def trace_diet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host cells of diet-derived features; the host sample axis is stored too."""
    c, md = cells(spark, data_dir), metadata(spark, data_dir)
    target = output_dir(spark, "trace_diet_features")
    if target:
        feat.host_sample_axis(c, md).write.parquet(
            os.path.join(target, "traced_sample_axis"))
    return feat.trace_diet_features(c, md).select("table_id", "sample_id", "feature_id", "value")


def presence_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.presence_absence(cells(spark, data_dir)).select("table_id", "feature_id", "sample_id", "value")


def label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traced host cells labelled with diet; written as a TSV sorted by sample."""
    out = feat.label_matrix(traced(spark, data_dir), metadata(spark, data_dir))
    target = output_dir(spark, "label_matrix")
    if target:
        lines = out.select(
            F.concat(F.col("table_id"), F.lit("_labelled.tsv")).alias("file_name"),
            F.concat_ws("\t", "sample_id", "feature_id").alias("line_ord"),
            F.concat_ws("\t", *[tsv_cell(F.col(c)) for c in ["sample_id", "label", "feature_id", "value"]])
            .alias("line"))
        header = out.select("table_id").distinct().select(
            F.concat(F.col("table_id"), F.lit("_labelled.tsv")).alias("file_name"),
            F.lit("").alias("line_ord"), F.lit("sample_id\tlabel\tfeature_id\tvalue").alias("line"))
        write_named_files(lines.unionByName(header), os.path.join(target, "labelled"))
    return out


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_matrix(cells(spark, data_dir), metadata(spark, data_dir))


def filter_min_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (feat.filter_min_counts(cells(spark, data_dir), 1000, 2)
            .select("table_id", "feature_id", "sample_id", "value"))


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows with a host subject per table and diet."""
    return feat.group_counts(metadata(spark, data_dir), "diet_composition", "host_subject_id")


def write_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: axis sizes and cell count; with an output folder, the long
    cells and one ``#OTU ID`` matrix per table are written."""
    c, md = cells(spark, data_dir), metadata(spark, data_dir)
    samples, features = sample_axis(c, md), feature_axis(c)
    target = output_dir(spark, "write_feature_tables")
    if target:
        write_cells(c, os.path.join(target, "feature_tables"))
        write_named_files(matrix_lines(c, samples, features), os.path.join(target, "feature_tsv"))
    n_f = features.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_features"))
    n_s = samples.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_samples"))
    n_c = c.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_cells"))
    return (n_s.join(n_f, "table_id", "left").join(n_c, "table_id", "left")
            .select("table_id", F.coalesce("n_features", F.lit(0)).alias("n_features"), "n_samples",
                    F.coalesce("n_cells", F.lit(0)).alias("n_cells")))


def sequence_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated sequences of all tables; with an output folder, a FASTA file."""
    out = feat.sequence_catalogue(cells(spark, data_dir))
    target = output_dir(spark, "sequence_catalogue")
    if target:
        (feat.fasta_lines(out).orderBy("ordinal").select("line")
         .write.text(os.path.join(target, "catalogue.fasta")))
    return out


def traced_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of each table that is non-zero in one of its food samples."""
    return feat.traced_features(cells(spark, data_dir), source_samples(metadata(spark, data_dir)))


def align_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.align_experiment(traced(spark, data_dir), metadata(spark, data_dir),
                                 traced_feature_set(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = align_experiment(spark, data_dir)
    return feat.stratified_folds(samples, k=10, repeats=10, seed=13)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the input tables stating what the jobs above return; the
# tests compare each job with its statement.

FEATURE_CELLS_SQL = f"WITH {CELLS_CTE} SELECT table_id, feature_id, sample_id, value FROM cells"

PRESENCE_ABSENCE_SQL = f"WITH {CELLS_CTE} SELECT table_id, feature_id, sample_id, 1.0 AS value FROM cells"

SAMPLE_METADATA_SQL = f"""WITH {METADATA_CTE}
SELECT table_id, sample_name, sample_source, diet_composition, t1d,
  {bool_sql('t1d')} AS t1d_bool, {bool_sql('antibiotics')} AS antibiotics_bool,
  {number_sql('age')} AS age_num, {number_sql('body_mass')} AS body_mass_num
FROM md"""

FEED_SAMPLES_SQL = f"""WITH {METADATA_CTE}
SELECT table_id, sample_name, description FROM md WHERE regexp_matches(description, 'feces')"""

NON_FOOD_CELLS_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE}, {SOURCES_CTE}
SELECT c.table_id, c.feature_id, c.sample_id, c.value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.table_id = c.table_id AND s.sample_id = c.sample_id)"""

TRACED_CELLS_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE}, {SOURCES_CTE}, {TRACED_CTE}
SELECT table_id, sample_id, feature_id, value FROM traced"""

LABELLED_CELLS_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE}, {SOURCES_CTE}, {TRACED_CTE}
SELECT t.table_id, t.sample_id, m.diet_composition AS label, t.feature_id, t.value
FROM traced t LEFT JOIN md m ON m.table_id = t.table_id AND m.sample_name = t.sample_id"""

ZERO_FILLED_MATRIX_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE},
samples AS (SELECT table_id, sample_id FROM cells UNION SELECT table_id, sample_name FROM md),
features AS (SELECT DISTINCT table_id, feature_id FROM cells)
SELECT s.table_id, s.sample_id, f.feature_id, coalesce(c.value, 0.0) AS value
FROM samples s JOIN features f USING (table_id)
LEFT JOIN cells c ON c.table_id = s.table_id AND c.sample_id = s.sample_id AND c.feature_id = f.feature_id"""

MIN_COUNT_CELLS_SQL = f"""WITH {CELLS_CTE},
deep AS (SELECT table_id, sample_id FROM cells GROUP BY ALL HAVING sum(value) >= 1000),
kept AS (SELECT c.* FROM cells c JOIN deep USING (table_id, sample_id)),
common AS (SELECT table_id, feature_id FROM kept GROUP BY ALL HAVING count(DISTINCT sample_id) >= 2)
SELECT k.table_id, k.feature_id, k.sample_id, k.value FROM kept k JOIN common USING (table_id, feature_id)"""

SUBJECTS_PER_DIET_SQL = f"""WITH {METADATA_CTE}
SELECT table_id, diet_composition, count(host_subject_id) AS n FROM md
WHERE diet_composition IS NOT NULL GROUP BY ALL"""

REKEYED_CELLS_SQL = f"""WITH {CELLS_CTE},
ids AS (SELECT DISTINCT table_id, sample_id,
          substr(CASE WHEN strpos(sample_id, '.') > 0 THEN substr(sample_id, strpos(sample_id, '.') + 1)
                      ELSE sample_id END, 1, 6) AS new_id FROM cells),
winners AS (SELECT table_id, new_id, min(sample_id) AS sample_id FROM ids GROUP BY ALL)
SELECT c.table_id, c.sample_id, w.new_id, c.feature_id, c.value FROM cells c JOIN winners w USING (table_id, sample_id)"""

TABLE_SIZES_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE},
samples AS (SELECT table_id, sample_id FROM cells UNION SELECT table_id, sample_name FROM md)
SELECT s.table_id,
  (SELECT count(DISTINCT feature_id) FROM cells c WHERE c.table_id = s.table_id) AS n_features,
  count(*) AS n_samples,
  (SELECT count(*) FROM cells c WHERE c.table_id = s.table_id) AS n_cells
FROM samples s GROUP BY s.table_id"""

SEQUENCE_CATALOGUE_SQL = f"""WITH {CELLS_CTE},
seqs AS (SELECT feature_id AS seq_id, min(table_id) AS first_table FROM cells GROUP BY 1)
SELECT seq_id, seq_id AS seq, first_table, row_number() OVER (ORDER BY first_table, seq_id) AS ordinal FROM seqs"""

LABELLED_VECTORS_SQL = f"""WITH {CELLS_CTE}, {METADATA_CTE}, {SOURCES_CTE}, {TRACED_CTE},
idx AS (SELECT table_id, feature_id, (row_number() OVER (PARTITION BY table_id ORDER BY feature_id) - 1)::INT AS i
        FROM traced_features),
sizes AS (SELECT table_id, count(*)::INT AS size FROM idx GROUP BY 1),
labelled AS (SELECT DISTINCT table_id, sample_name AS sample_id, diet_composition AS label FROM md
             WHERE coalesce(sample_source = 'food', false) = false AND diet_composition IS NOT NULL),
entries AS (SELECT t.table_id, t.sample_id, list(idx.i ORDER BY idx.i) AS indices,
                   list(t.value ORDER BY idx.i) AS "values"
            FROM traced t JOIN idx USING (table_id, feature_id) GROUP BY ALL)
SELECT l.table_id, l.sample_id, l.label, s.size, coalesce(e.indices, []::INT[]) AS indices,
       coalesce(e."values", []::DOUBLE[]) AS "values"
FROM labelled l JOIN sizes s USING (table_id) LEFT JOIN entries e USING (table_id, sample_id)"""

STACKED_SAMPLE_SHEETS_SQL = f"""WITH {METADATA_CTE},
{SAMPLES_CTE}, {SAMPLE_ATTRS_CTE},
wide AS (SELECT s.accession AS sample_name,
                {", ".join(f"arg_max(a.value, a.pos) FILTER (WHERE a.field = '{f}') AS {f}"
                           for f in ["sample_type", "host_subject_id", "age", "collection_date", "latitude",
                                     "longitude", "sex"])}
         FROM samples s LEFT JOIN sample_attrs a USING (accession) GROUP BY s.accession)
SELECT sample_name, table_id, sample_type, host_subject_id, age, collection_date FROM md
UNION ALL BY NAME
SELECT * FROM wide"""
