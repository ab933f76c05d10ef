"""Study import: runs -> filtered, named, enriched runs with prep files.

Every operator works on all studies at once, so each window, aggregate and
join is keyed by the study as well. Whole-study conditions ("a study has one
sample", "no run of the study has this field") are computed as small
per-study aggregates and joined back, never as windows over a whole study,
so a study holding a large share of the runs does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amplicore.functions.text import runinfo_header, scrub, split_caps
from amplicore.operators.ordinals import ordinal_within, stable_hash
from amplicore.sources.runs import RUN_COLUMNS

#: Fields that always belong to the preparation sheet.
PREP_FIELDS = [
    "run_prefix", "experiment_accession", "platform", "instrument_model", "library_strategy",
    "library_source", "library_layout", "library_selection", "fastq_ftp", "ena_checklist",
    "ena_spot_count", "ena_base_count", "ena_first_public", "ena_last_update",
    "instrument_platform", "submitted_format", "sequencing_method", "target_gene",
    "target_subfragment", "primer", "raw_reads", "non_human_reads", "post_qc_reads",
    "frac_non_human_from_raw", "frac_non_human_from_qc",
]

#: Column names a document attribute may not overwrite; such a tag is
#: stored with the prefix ``orig_``.
RESERVED_FIELDS = ["study_id", "sample_name", "run_prefix", "prep_file"]

#: Target-gene spellings of amplicon runs and the prep type each names.
AMPLICON_TARGETS = {
    "16S": ["16S", "16S rRNA", "16S rDNA", "16S RNA", "16S DNA", "16S "],
    "18S": ["18S", "18S rRNA", "18S rDNA", "18S RNA", "18S DNA", "18S "],
    "ITS": ["ITS", "ITS1", "ITS2", "ITS "],
}

#: Library strategies and the prep type each names (spellings as used in
#: existing sheet file names, including 'Metgenomic').
STRATEGY_TYPES = {
    "Metagenomic": ["POOLCLONE", "CLONE", "WGS", "WGA", "ChIP-Seq"],
    "Metatranscriptomic": ["WXS", "RNA-Seq", "miRNA-Seq", "ncRNA-Seq"],
    "Metgenomic": ["Bisulfite-Seq"],
}

#: Strategies whose prep type comes from the experiment's target gene.
AMPLICON_STRATEGIES = ["AMPLICON", "OTHER"]
UNKNOWN_PREP_TYPE = "AMBIGIOUS"
PLACEHOLDER = "XXEBIXX"
AMPLICON_PREP_TYPES = ["16S", "ITS", "18S"]
AMPLICON_PLACEHOLDER_FIELDS = ["target_gene", "target_subfragment", "primer"]

#: Filter steps in the order they run: (step, name, canonical column).
FILTER_STEPS = [
    (1, "instrument_platform", "platform"),
    (2, "library_strategy", "library_strategy"),
    (3, "scientific_name", "scientific_name"),
    (4, "library_source", "library_source"),
]


# ---------------------------------------------------------------- filters

def _in_list(c: Column, values: list[str] | None) -> Column:
    """Case-insensitive IN; an empty list passes everything, null fails."""
    if not values:
        return F.lit(True)
    return F.coalesce(F.lower(c).isin([v.lower() for v in values]), F.lit(False))


def filter_predicate(platforms=None, strategies=None, names=None, sources=None) -> Column:
    """AND of the four case-insensitive list filters on canonical runs."""
    lists = [platforms, strategies, names, sources]
    cond = F.lit(True)
    for (_, _, column), values in zip(FILTER_STEPS, lists):
        cond = cond & _in_list(F.col(column), values)
    return cond


def filter_runs(runs: DataFrame, platforms=None, strategies=None, names=None,
                sources=None) -> DataFrame:
    """Keep runs whose platform, strategy, scientific name and source are listed."""
    return runs.where(filter_predicate(platforms, strategies, names, sources))


def selection_report(runs: DataFrame, platforms=None, strategies=None, names=None,
                     sources=None) -> DataFrame:
    """Per study and filter step, the values the step saw and whether each passed.

    One row per study, step and distinct value (null included) among runs
    that passed the earlier steps. ``study_left_empty`` flags studies with no
    run passing every step.
    """
    lists = [platforms, strategies, names, sources]
    passes = [_in_list(F.col(c), v) for (_, _, c), v in zip(FILTER_STEPS, lists)]
    items = []
    earlier = F.lit(True)
    for (step, name, column), passed in zip(FILTER_STEPS, passes):
        items.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("filter"),
                              F.col(column).alias("value"), earlier.alias("eligible"),
                              passed.alias("kept")))
        earlier = earlier & passed
    seen = (runs.select("study_accession", earlier.alias("all_pass"),
                        F.explode(F.array(*items)).alias("i"))
            .where("i.eligible"))
    per_value = seen.groupBy("study_accession", "i.step", "i.filter", "i.value").agg(
        F.count(F.lit(1)).alias("n_runs"), F.bool_or("i.kept").alias("kept"))
    studies = runs.groupBy("study_accession").agg(
        (~F.bool_or(earlier)).alias("study_left_empty"))
    return (per_value.join(studies, "study_accession")
            .select("study_accession", F.col("step").cast("int"), "filter", "value",
                    "n_runs", "kept", "study_left_empty"))


def head_runs(runs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` runs of each study by report order, with a 1-based rank.

    ``row_number() <= n`` is planned as a per-partition group limit before
    the shuffle, so only ``n`` rows per study and partition move.
    """
    w = Window.partitionBy("study_accession").orderBy("row_ord", "run_accession")
    return (runs.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def sample_runs(runs: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, size)`` runs per study, drawn by a seeded hash order."""
    w = Window.partitionBy("study_accession").orderBy(
        stable_hash(F.lit(seed), F.col("run_accession")), "run_accession")
    return (runs.withColumn("__r", F.row_number().over(w))
            .where(F.col("__r") <= n).drop("__r"))


def dedupe_samples(runs: DataFrame) -> DataFrame:
    """The whole first run row (by report order) of each sample per study.

    ``min_by`` over a struct is a partial aggregate: a study with many runs
    per sample is reduced before the shuffle.
    """
    cols = [c for c in runs.columns if c not in ("study_accession", "sample_accession")]
    first = runs.groupBy("study_accession", "sample_accession").agg(
        F.min_by(F.struct(*cols), F.struct("row_ord", "run_accession")).alias("r"))
    return first.select("study_accession", "sample_accession", *[F.col(f"r.{c}").alias(c) for c in cols])


# ----------------------------------------------------------- sample names

def derive_sample_names(runs: DataFrame) -> DataFrame:
    """``sample_name`` per run: the sample id, or a run-level name.

    When a study has several runs but a single sample id, a run with a
    library name is named by the scrubbed library name (``_`` -> ``.``) if
    library names vary in the study, and ``<sample>.<run>`` otherwise.
    """
    per_study = runs.groupBy("study_accession").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("sample_accession").alias("n_samples"),
        F.count_distinct("library_name").alias("n_libraries"))
    joined = runs.join(per_study, "study_accession")
    one_sample = (F.col("n_runs") > 1) & (F.col("n_samples") == 1)
    from_library = F.replace(scrub(F.col("library_name")), F.lit("_"), F.lit("."))
    run_level = F.concat_ws(".", "sample_accession", "run_accession")
    name = (F.when(one_sample & (F.col("n_libraries") > 1) & F.col("library_name").isNotNull(),
                   from_library)
             .when(one_sample, run_level)
             .otherwise(F.col("sample_accession")))
    return joined.withColumn("sample_name", name).drop("n_runs", "n_samples", "n_libraries")


# -------------------------------------------------------------- enrichment

def _report_items(runs: DataFrame) -> DataFrame:
    items = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"),
                      F.lit(i).alias("pos")) for i, c in enumerate(RUN_COLUMNS)]
    return runs.select("run_accession", F.explode(F.array(*items)).alias("i")).select(
        "run_accession", "i.field", "i.value", F.lit("report").alias("source"),
        F.lit(0).alias("lvl"), "i.pos")


def _protect(field: Column) -> Column:
    return F.when(field.isin(RESERVED_FIELDS), F.concat(F.lit("orig_"), field)).otherwise(field)


def _document_items(runs: DataFrame, attrs: DataFrame, key: str, source: str, lvl: int) -> DataFrame:
    return (runs.select("run_accession", F.col(key).alias("accession"))
            .join(attrs, "accession")
            .select("run_accession", _protect(F.col("field")).alias("field"), "value",
                    F.lit(source).alias("source"), F.lit(lvl).alias("lvl"), "pos"))


def usable_runs(runs: DataFrame, sample_docs: DataFrame, experiment_docs: DataFrame) -> DataFrame:
    """Runs whose sample and experiment both have a usable document."""
    return (runs.join(sample_docs.select(F.col("accession").alias("sample_accession")),
                      "sample_accession", "left_semi")
            .join(experiment_docs.select(F.col("accession").alias("experiment_accession")),
                  "experiment_accession", "left_semi"))


def rejected_runs(runs: DataFrame, sample_docs: DataFrame, experiment_docs: DataFrame) -> DataFrame:
    """``(study_accession, run_accession, reason)`` for runs missing a document."""
    s = sample_docs.select(F.col("accession").alias("sample_accession"), F.lit(True).alias("has_s"))
    e = experiment_docs.select(F.col("accession").alias("experiment_accession"), F.lit(True).alias("has_e"))
    joined = runs.join(s, "sample_accession", "left").join(e, "experiment_accession", "left")
    reason = (F.when(F.col("has_s").isNull(), F.lit("no sample document"))
               .when(F.col("has_e").isNull(), F.lit("no experiment document")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("study_accession", "run_accession", "reason"))


def enrich_runs(runs: DataFrame, experiment_attrs: DataFrame, sample_attrs: DataFrame) -> DataFrame:
    """Final ``(run_accession, field, value, source)`` of each accepted run.

    Writes are ordered report < experiment attributes < sample items, each
    by position; the last write of a field wins. ``runs`` must already be
    limited to runs with usable documents.
    """
    items = (_report_items(runs)
             .unionByName(_document_items(runs, experiment_attrs, "experiment_accession", "prep", 1))
             .unionByName(_document_items(runs, sample_attrs, "sample_accession", "sample", 2)))
    final = items.groupBy("run_accession", "field").agg(
        F.max_by(F.struct("value", "source"), F.struct("lvl", "pos")).alias("w"))
    return final.select("run_accession", "field", F.col("w.value").alias("value"),
                        F.col("w.source").alias("source"))


# ---------------------------------------------------------------- prep files

def target_genes(experiment_attrs: DataFrame) -> DataFrame:
    """``(experiment_accession, target_gene)``: the last target_gene item."""
    return (experiment_attrs.where(F.col("field") == "target_gene")
            .groupBy(F.col("accession").alias("experiment_accession"))
            .agg(F.max_by("value", "pos").alias("target_gene")))


def prep_type_expr(strategy: Column, target_gene: Column) -> Column:
    """Prep type from the strategy, or from the target gene for amplicons."""
    gene = F.lit(UNKNOWN_PREP_TYPE)
    for result, spellings in reversed(list(AMPLICON_TARGETS.items())):
        gene = F.when(target_gene.isin(spellings), F.lit(result)).otherwise(gene)
    other = F.lit(UNKNOWN_PREP_TYPE)
    for result, strategies in reversed(list(STRATEGY_TYPES.items())):
        other = F.when(strategy.isin(strategies), F.lit(result)).otherwise(other)
    return F.when(strategy.isin(AMPLICON_STRATEGIES), gene).otherwise(other)


def assign_prep_types(runs: DataFrame, experiment_attrs: DataFrame) -> DataFrame:
    """Add ``target_gene`` (experiment's, never the sample's) and ``prep_type``."""
    return (runs.join(target_genes(experiment_attrs), "experiment_accession", "left")
            .withColumn("prep_type", prep_type_expr(F.col("library_strategy"), F.col("target_gene"))))


def assign_prep_files(runs: DataFrame, max_prep: int) -> DataFrame:
    """Add ``prep_file`` and ``part`` to runs with ``sample_name`` and ``prep_type``.

    ``prep_file`` is ``<prep_type>_<n>`` with ``n`` the run's ordinal among
    runs of its study, prep type and sample, so a sample never repeats in a
    prep file. ``part`` chunks each prep file into ``max_prep`` runs. The
    chunk ordinal is computed with :func:`ordinal_within`, which stays
    balanced when one study's prep file holds most of the runs.
    """
    w = Window.partitionBy("study_accession", "prep_type", "sample_name").orderBy("row_ord", "run_accession")
    with_file = runs.withColumn(
        "prep_file", F.concat_ws("_", "prep_type", (F.row_number().over(w) - 1).cast("string")))
    ordered = ordinal_within(with_file, ["study_accession", "prep_file"], "row_ord",
                             ["run_accession"], "__m")
    return ordered.withColumn("part", F.floor(F.col("__m") / F.lit(max_prep)).cast("int")).drop("__m")


# ------------------------------------------------------- study documents

def resolve_study_ids(study_accessions: DataFrame, study_docs: DataFrame) -> DataFrame:
    """Project accession -> study id and the two archive ids of its study."""
    projects = study_docs.where(F.col("kind") == "project").select(
        F.col("accession").alias("study_accession"), F.col("secondary_id").alias("study_id"))
    studies = study_docs.where(F.col("kind") == "study").select(
        F.col("accession").alias("study_id"), F.col("secondary_id").alias("primary_ebi_id"),
        F.col("primary_id").alias("secondary_ebi_id"))
    return (study_accessions.join(projects, "study_accession", "left")
            .join(studies, "study_id", "left")
            .select("study_accession", "study_id", "primary_ebi_id", "secondary_ebi_id"))


def study_configs(study_accessions: DataFrame, study_docs: DataFrame) -> DataFrame:
    """Title, alias, abstract and description per study with fallbacks.

    The study document wins, then the project document, then the
    placeholder. The abstract falls back to the project's description but
    never to the study's own description.
    """
    ids = resolve_study_ids(study_accessions, study_docs)
    project = study_docs.where(F.col("kind") == "project").select(
        F.col("accession").alias("study_accession"), F.col("title").alias("p_title"),
        F.col("alias").alias("p_alias"), F.col("description").alias("p_description"))
    study = study_docs.where(F.col("kind") == "study").select(
        F.col("accession").alias("study_id"), F.col("title").alias("s_title"),
        F.col("alias").alias("s_alias"), F.col("abstract").alias("s_abstract"),
        F.col("description").alias("s_description"))
    ph = F.lit(PLACEHOLDER)
    return (ids.join(project, "study_accession", "left").join(study, "study_id", "left")
            .select("study_accession",
                    F.coalesce("s_title", "p_title", ph).alias("study_title"),
                    F.coalesce("s_alias", "p_alias", ph).alias("study_alias"),
                    F.coalesce("s_abstract", "p_description", ph).alias("study_abstract"),
                    F.coalesce("s_description", ph).alias("study_description")))


def render_study_config(configs: DataFrame, ids: DataFrame, fixed: dict[str, str]) -> DataFrame:
    """``(study_accession, config_text, title_text)`` ready to write.

    ``fixed`` holds the configuration keys that do not come from documents
    (for example the reporting settings of the receiving system).
    """
    lines = [F.format_string("%s = %s", F.lit(k), F.lit(v)) for k, v in fixed.items()]
    joined = configs.join(ids, "study_accession", "left")
    body = F.concat_ws("\n", F.lit("[required]"),
                       F.concat(F.lit("study_title = "), F.col("study_title")),
                       F.concat(F.lit("study_alias = "), F.col("study_alias")),
                       F.concat(F.lit("study_abstract = "), F.col("study_abstract")),
                       F.concat(F.lit("study_description = "), F.col("study_description")),
                       F.concat(F.lit("primary_ebi_id = "), F.coalesce("primary_ebi_id", F.lit(PLACEHOLDER))),
                       F.concat(F.lit("secondary_ebi_id = "), F.coalesce("secondary_ebi_id", F.lit(PLACEHOLDER))),
                       *lines)
    return joined.select("study_accession", body.alias("config_text"),
                         F.col("study_title").alias("title_text"))


# ----------------------------------------------------------- attributes

def pivot_attributes(attrs: DataFrame, fields: list[str], accessions: DataFrame | None = None) -> DataFrame:
    """Wide sheet: one column per requested field, the item with greatest pos.

    Written as one conditional ``max_by`` per field, a single partial
    aggregate with no pivot-value discovery pass.
    """
    wide = attrs.groupBy("accession").agg(*[
        F.max_by("value", F.when(F.col("field") == f, F.col("pos"))).alias(f) for f in fields])
    if accessions is not None:
        wide = accessions.select("accession").join(wide, "accession", "left")
    return wide


def normalize_sample_types(sample_attrs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Simple type and three ontology levels per sample with a sample type.

    The lookup is exact (case and spaces matter). A level the sample already
    states wins over the lookup's, each level on its own.
    """
    own = pivot_attributes(sample_attrs, ["sample_type", "empo_1", "empo_2", "empo_3"])
    typed = own.where(F.col("sample_type").isNotNull())
    lk = lookup.select("sample_type", "simple_sample_type",
                       *[F.col(f"empo_{i}").alias(f"lk_empo_{i}") for i in (1, 2, 3)])
    return (typed.join(lk, "sample_type", "left")
            .select("accession", "sample_type", "simple_sample_type",
                    *[F.coalesce(F.col(f"empo_{i}"), F.col(f"lk_empo_{i}")).alias(f"qiita_empo_{i}")
                      for i in (1, 2, 3)]))


def scrub_names(tags: DataFrame) -> DataFrame:
    """``(tag, once, twice)``: the scrub applied once and twice."""
    return tags.select("tag", scrub(F.col("tag")).alias("once"),
                       scrub(scrub(F.col("tag"))).alias("twice"))


def runinfo_headers(tags: DataFrame) -> DataFrame:
    """``(tag, split, header)``: CamelCase header text -> snake-case name."""
    return tags.select("tag", split_caps(F.col("tag")).alias("split"),
                       runinfo_header(F.col("tag")).alias("header"))


# ------------------------------------------------------- sheet routing

def split_sample_prep(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """``(study_accession, field, sheet)`` for every field of the studies' runs.

    A field is a prep field when it is in :data:`PREP_FIELDS` or any run of
    the study has it from an experiment document.
    """
    fields = enriched.join(runs.select("run_accession", "study_accession"), "run_accession")
    per_field = fields.groupBy("study_accession", "field").agg(
        F.bool_or(F.col("source") == "prep").alias("from_prep"))
    sheet = F.when(F.col("field").isin(PREP_FIELDS) | F.col("from_prep"), F.lit("prep")).otherwise(F.lit("sample"))
    return per_field.select("study_accession", "field", sheet.alias("sheet"))


def drop_empty_columns(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """``(study_accession, field, n_filled)`` for fields with a value in the study."""
    fields = enriched.join(runs.select("run_accession", "study_accession"), "run_accession")
    return (fields.groupBy("study_accession", "field")
            .agg(F.count("value").alias("n_filled"))
            .where(F.col("n_filled") > 0))


def amplicon_placeholders(runs: DataFrame, enriched: DataFrame) -> DataFrame:
    """``XXEBIXX`` for amplicon fields that no run of the study has at all."""
    present = (enriched.where(F.col("field").isin(AMPLICON_PLACEHOLDER_FIELDS))
               .join(runs.select("run_accession", "study_accession"), "run_accession")
               .select("study_accession", "field").distinct())
    amplicon = runs.where(F.col("prep_type").isin(AMPLICON_PREP_TYPES)).select(
        "run_accession", "study_accession",
        F.explode(F.array(*[F.lit(f) for f in AMPLICON_PLACEHOLDER_FIELDS])).alias("field"))
    return (amplicon.join(present, ["study_accession", "field"], "left_anti")
            .select("run_accession", "field", F.lit(PLACEHOLDER).alias("value")))
