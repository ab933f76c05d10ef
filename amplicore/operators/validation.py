"""Template validation of enriched runs.

Rules are one row per template, field and branch (see
:mod:`amplicore.sources.templates`). Values are long ``(run, field, value)``
rows, so validating is a join of distinct values to rule branches followed
by a ``bool_or`` over branches: no per-row Python, and each distinct value
is judged once per branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicore.functions.text import INTEGER_PATTERN, NUMBER_PATTERN
from amplicore.sources.templates import template_by_key

NOT_PROVIDED = "not provided"


def renamed_organism(enriched: DataFrame, runs: DataFrame, rules: DataFrame, template_file: str) -> DataFrame:
    """``enriched`` with the scientific name that a template stands for in all ``runs``, their own as ``orig_scientific_name``."""
    field = F.when(F.col("field") == "scientific_name", "orig_scientific_name").otherwise(F.col("field"))
    name = rules.where(F.col("template_file") == template_file).agg(F.max("template_key")).first()[0]
    own = enriched.where(F.col("field") != "orig_scientific_name").withColumn("field", field)
    return own.unionByName(runs.select("run_accession", F.lit("scientific_name").alias("field"), F.lit(name).cast("string").alias("value"), F.lit("report").alias("source")))


def select_templates(runs: DataFrame, enriched: DataFrame, rules: DataFrame, template_file: str | None = None) -> DataFrame:
    """``(run_accession, study_accession, scientific_name, template_file)`` per run.

    A given ``template_file`` applies to all runs.

    The template is the file whose key equals the run's final scientific
    name exactly; on a shared key the greatest file name wins. Runs without
    a match keep a null template and pass through unvalidated.
    """
    names = (enriched.where(F.col("field") == "scientific_name")
             .select("run_accession", F.col("value").alias("scientific_name")))
    if template_file:
        if rules.where(F.col("template_file") == template_file).isEmpty():
            raise ValueError(f"there is no template {template_file} with rules")
        return runs.select("run_accession", "study_accession").join(names, "run_accession", "left").withColumn("template_file", F.lit(template_file))
    keys = template_by_key(rules).withColumnRenamed("template_key", "scientific_name")
    return (runs.select("run_accession", "study_accession")
            .join(names, "run_accession", "left")
            .join(keys, "scientific_name", "left")
            .select("run_accession", "study_accession", "scientific_name", "template_file"))


def no_template_findings(selected: DataFrame) -> DataFrame:
    """Finding ``no_template`` for each run without a template."""
    return (selected.where(F.col("template_file").isNull())
            .select("run_accession", "study_accession", F.lit(None).cast("string").alias("template_file"),
                    F.lit("scientific_name").alias("field"), F.col("scientific_name").alias("value"),
                    F.lit("no_template").alias("kind")))


def apply_template_defaults(selected: DataFrame, enriched: DataFrame, rules: DataFrame) -> DataFrame:
    """``(run_accession, field, value)`` for template fields absent from the study.

    The value is the rule default as text, else ``not provided``. A field
    present in any run of the study, even as null, is not filled.
    """
    with_template = selected.where(F.col("template_file").isNotNull())
    study_fields = (enriched.join(selected.select("run_accession", "study_accession"), "run_accession")
                    .select("study_accession", "field").distinct())
    template_fields = (rules.groupBy("template_file", "field")
                       .agg(F.first("default", ignorenulls=True).alias("default")))
    wanted = with_template.join(template_fields, "template_file")
    return (wanted.join(study_fields, ["study_accession", "field"], "left_anti")
            .select("run_accession", "field",
                    F.coalesce(F.col("default"), F.lit(NOT_PROVIDED)).alias("value")))


def template_values(selected: DataFrame, enriched: DataFrame, defaults: DataFrame) -> DataFrame:
    """Values judged by templates: enriched values plus filled defaults."""
    runs = selected.where(F.col("template_file").isNotNull()).select(
        "run_accession", "study_accession", "template_file")
    values = enriched.select("run_accession", "field", "value").unionByName(defaults)
    return values.join(runs, "run_accession")


def _numeric(value: Column, pattern: str) -> Column:
    return value.rlike(pattern)


def _branch_checks(value: Column) -> dict[str, Column]:
    """Acceptance and bound failures of one value against one branch row."""
    t = F.col("type")
    is_number_branch = t.isin("number", "integer")
    pattern_ok = F.when(t == "integer", _numeric(value, INTEGER_PATTERN)).otherwise(
        _numeric(value, NUMBER_PATTERN))
    v = F.when(pattern_ok, value.cast("double"))
    below = (F.coalesce(v < F.col("min"), F.lit(False)) |
             F.coalesce(v <= F.col("min_exclusive"), F.lit(False)))
    above = (F.coalesce(v > F.col("max"), F.lit(False)) |
             F.coalesce(v >= F.col("max_exclusive"), F.lit(False)))
    accepts = (F.when(F.col("allowed").isNotNull(), F.array_contains(F.col("allowed"), value))
                .when(is_number_branch, pattern_ok & ~below & ~above)
                .when((t == "datetime") & F.col("regex").isNotNull(), F.regexp_like(value, F.col("regex")))
                .otherwise(F.lit(True)))
    numeric_failure = F.col("allowed").isNull() & is_number_branch & pattern_ok
    return {
        "accepts": accepts,
        "only_below": numeric_failure & below & ~above,
        "only_above": numeric_failure & above & ~below,
    }


def validate_sample_values(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Findings for values no branch of the field's rule accepts.

    ``kind`` is ``below_min`` or ``above_max`` when a numeric branch fails
    only on that bound, else ``not_allowed``. Data is not changed.
    """
    distinct_values = (values.where(F.col("value").isNotNull())
                       .select("template_file", "field", "value").distinct())
    checks = _branch_checks(F.col("value"))
    judged = (distinct_values.join(rules, ["template_file", "field"])
              .groupBy("template_file", "field", "value")
              .agg(F.bool_or(checks["accepts"]).alias("ok"),
                   F.bool_or(checks["only_below"]).alias("below"),
                   F.bool_or(checks["only_above"]).alias("above"))
              .where(~F.col("ok")))
    kind = (F.when(F.col("below"), F.lit("below_min"))
             .when(F.col("above"), F.lit("above_max"))
             .otherwise(F.lit("not_allowed")))
    return (values.join(judged, ["template_file", "field", "value"])
            .select("run_accession", "template_file", "field", "value", kind.alias("kind")))


def validate_declared_rules(values: DataFrame, runs_with_template: DataFrame, rules: DataFrame) -> DataFrame:
    """Findings for the regex, unique, required, empty and type rules.

    Rules are the branch-0 rows. ``missing_required`` covers runs with no
    non-null value of a required field; ``not_unique`` marks every run of a
    study and template sharing a value of a unique field (found with an
    aggregate and a join rather than a window over the study).
    """
    plain = rules.where(F.col("branch") == 0)
    present = values.join(plain, ["template_file", "field"])
    v = F.col("value")
    t = F.col("type")
    findings = [
        present.where((F.col("empty") == F.lit(False)) & v.isNotNull() & (F.trim(v) == ""))
               .withColumn("kind", F.lit("empty")),
        present.where(F.col("regex").isNotNull() & v.isNotNull() &
                      ~F.regexp_like(v, F.concat(F.lit("^(?:"), F.col("regex"), F.lit(")$"))))
               .withColumn("kind", F.lit("regex")),
        present.where(v.isNotNull() & (((t == "integer") & ~v.rlike(INTEGER_PATTERN)) |
                                       ((t == "number") & ~v.rlike(NUMBER_PATTERN))))
               .withColumn("kind", F.lit("type")),
    ]
    unique_values = present.where((F.col("unique") == F.lit(True)) & v.isNotNull())
    shared = (unique_values.groupBy("study_accession", "template_file", "field", "value")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"))
    findings.append(unique_values.join(shared, ["study_accession", "template_file", "field", "value"],
                                       "left_semi").withColumn("kind", F.lit("not_unique")))
    cols = ["run_accession", "template_file", "field", "value", "kind"]
    out = findings[0].select(*cols)
    for f in findings[1:]:
        out = out.unionByName(f.select(*cols))
    required = plain.where(F.col("required") == F.lit(True)).select("template_file", "field")
    expected = runs_with_template.select("run_accession", "template_file").join(required, "template_file")
    filled = values.where(v.isNotNull()).select("run_accession", "field")
    missing = (expected.join(filled, ["run_accession", "field"], "left_anti")
               .select("run_accession", "template_file", "field",
                       F.lit(None).cast("string").alias("value"), F.lit("missing_required").alias("kind")))
    return out.unionByName(missing)


def violation_summary(findings: DataFrame, runs: DataFrame) -> DataFrame:
    """Row count per study, template, field, value (null included) and kind."""
    return (findings.join(runs.select("run_accession", "study_accession"), "run_accession")
            .groupBy("study_accession", "template_file", "field", "value", "kind")
            .agg(F.count(F.lit(1)).alias("n_rows")))
