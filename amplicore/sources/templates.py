"""Validation templates: YAML ``field -> rule`` files as rule rows.

Templates are few and small, so each file's text is parsed by PyYAML inside
an Arrow-batched ``mapInPandas`` task; everything after that is DataFrame
work. Scalars are read as written (``193`` stays ``'193'``), which keeps
defaults exactly as the template states them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = (
    "template_file string, template_key string, field string, branch int, type string, "
    "allowed array<string>, min double, max double, min_exclusive double, max_exclusive double, "
    "regex string, default string, required boolean, empty boolean, unique boolean, status string"
)

RULE_COLUMNS = [c.split()[0] for c in RULE_SCHEMA.split(", ") if not c.startswith("status")]


def _number(value) -> float | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    try:
        return float(str(value).strip())
    except ValueError:
        return None


def _flag(value) -> bool | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return str(value).strip().lower() in ("true", "yes", "on", "1")


def _text(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return str(value)


def _rule_rows(template_file: str, text: str | None) -> list[dict]:
    import yaml

    empty = {c: None for c in RULE_COLUMNS}
    if text is None or not text.strip():
        return [{**empty, "template_file": template_file, "status": "empty"}]
    try:
        parsed = yaml.load(text, Loader=yaml.BaseLoader)
    except yaml.YAMLError:
        return [{**empty, "template_file": template_file, "status": "unreadable"}]
    if not parsed:
        return [{**empty, "template_file": template_file, "status": "empty"}]
    if not isinstance(parsed, dict):
        return [{**empty, "template_file": template_file, "status": "unreadable"}]
    key_rule = parsed.get("scientific_name")
    key = _text(key_rule.get("default")) if isinstance(key_rule, dict) else None
    rows = []
    for field, rule in parsed.items():
        rule = rule if isinstance(rule, dict) else {}
        shared = {
            "template_file": template_file, "template_key": key, "field": str(field),
            "default": _text(rule.get("default")), "required": _flag(rule.get("required")),
            "empty": _flag(rule.get("empty")), "unique": _flag(rule.get("unique")), "status": "ok",
        }
        anyof = rule.get("anyof")
        branches = list(enumerate(anyof, start=1)) if isinstance(anyof, list) else [(0, rule)]
        for number, branch in branches:
            branch = branch if isinstance(branch, dict) else {}
            allowed = branch.get("allowed")
            rows.append({
                **shared, "branch": number, "type": _text(branch.get("type")),
                "allowed": [str(a) for a in allowed] if isinstance(allowed, list) else None,
                "min": _number(branch.get("min")), "max": _number(branch.get("max")),
                "min_exclusive": _number(branch.get("min_exclusive")),
                "max_exclusive": _number(branch.get("max_exclusive")),
                "regex": _text(branch.get("regex")),
            })
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = RULE_COLUMNS + ["status"]
    for batch in batches:
        rows = []
        for name, text in zip(batch["template_file"], batch["yaml_text"]):
            rows.extend(_rule_rows(name, text))
        yield pd.DataFrame(rows, columns=columns)


def parse_templates(templates: DataFrame) -> DataFrame:
    """Rule rows plus one status row per unreadable or empty file."""
    return (templates.select("template_file", "yaml_text")
            .mapInPandas(_parse_batches, RULE_SCHEMA))


def load_templates(templates: DataFrame) -> DataFrame:
    """One rule row per template file, field and branch.

    Branch 0 is a rule without ``anyof``; ``anyof`` branches count from 1
    and carry the rule-level ``default``, ``required``, ``empty`` and
    ``unique``. Unreadable or empty files give no rows (see
    :func:`template_file_report`).
    """
    return parse_templates(templates).where(F.col("status") == "ok").select(*RULE_COLUMNS)


def template_file_report(templates: DataFrame) -> DataFrame:
    """``(template_file, status)`` for files that are unreadable or empty."""
    return (parse_templates(templates).where(F.col("status") != "ok")
            .select("template_file", "status").distinct())


def shared_template_keys(rules: DataFrame) -> DataFrame:
    """Keys claimed by several files, with the files and the winner.

    The greatest file name in sorted order wins a shared key.
    """
    files = rules.where(F.col("template_key").isNotNull()).select("template_key", "template_file").distinct()
    return (files.groupBy("template_key")
            .agg(F.sort_array(F.collect_list("template_file")).alias("files"),
                 F.max("template_file").alias("winner"))
            .where(F.size("files") > 1))


def template_by_key(rules: DataFrame) -> DataFrame:
    """``(template_key, template_file)``: the winning file per key."""
    files = rules.where(F.col("template_key").isNotNull()).select("template_key", "template_file").distinct()
    return files.groupBy("template_key").agg(F.max("template_file").alias("template_file"))

