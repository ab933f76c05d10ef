"""Shared fragments of the reference SQL that states what jobs compute.

The reference SQL runs in DuckDB over the input tables (one view per
table) and is compared with the Spark jobs by the tests. Fragments are
built from the same constants the jobs use, so both sides share one list
of tokens and replacements.
"""

from __future__ import annotations

from amplicore.functions.text import FALSE_TOKENS, NULL_TOKENS, SCRUB_REPLACEMENTS, TRUE_TOKENS


def quoted(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def scrub_sql(expr: str) -> str:
    """Nested ``replace`` calls applying the scrub list in order."""
    for old, new in SCRUB_REPLACEMENTS:
        expr = f"replace({expr}, '{old.replace(chr(39), chr(39) * 2)}', '{new}')"
    return expr


def bool_sql(col: str) -> str:
    return (f"CASE WHEN {col} IN ({quoted(TRUE_TOKENS)}) THEN true "
            f"WHEN {col} IN ({quoted(FALSE_TOKENS)}) THEN false END")


def number_sql(col: str) -> str:
    dotted = f"replace({col}, ',', '.')"
    return (f"CASE WHEN {col} IN ({quoted(NULL_TOKENS)}) THEN NULL "
            f"WHEN regexp_full_match({dotted}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({dotted} AS DOUBLE) END")


#: Non-zero cells of the feature tables.
CELLS_CTE = """cells AS (
  SELECT table_id, feature_id, sample_id, sum(count) AS value
  FROM (SELECT DISTINCT table_id, feature_id, sample_id, count FROM otu_counts)
  GROUP BY ALL HAVING sum(count) <> 0)"""

#: Sample-sheet rows without the type-declaration row.
METADATA_CTE = """md AS (SELECT * FROM sample_metadata WHERE sample_name <> '#q2:types')"""

#: Food samples per table.
SOURCES_CTE = """src AS (SELECT DISTINCT table_id, sample_name AS sample_id FROM md WHERE sample_source = 'food')"""

#: Cells of host samples whose feature occurs in a food sample of the table.
TRACED_CTE = """traced_features AS (
  SELECT DISTINCT c.table_id, c.feature_id FROM cells c JOIN src USING (table_id, sample_id)),
traced AS (
  SELECT c.table_id, c.sample_id, c.feature_id, c.value FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.table_id = c.table_id AND s.sample_id = c.sample_id)
    AND EXISTS (SELECT 1 FROM traced_features t WHERE t.table_id = c.table_id AND t.feature_id = c.feature_id))"""

#: Distinct runs of the run reports.
RUNS_CTE = """runs AS (SELECT DISTINCT * FROM run_reports)"""
