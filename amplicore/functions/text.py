"""Text expressions: name scrubbing, CamelCase splitting, entity decoding,
token coercion. Every function takes and returns a Column, so the work stays
on the JVM inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal replacements that turn archive attribute tags into column names,
# applied one replace-all pass each, in this order.
SCRUB_REPLACEMENTS = [
    ("__", "_"), (" ", "_"), ("-", "_"), ("(", "_leftparen_"), (")", "_rightparen_"),
    ("/", "_per_"), ("|", "_bar_"), ("~", "_tilde_"), ("`", "_"), ("@", "_at_"),
    ("#", "_number_"), ("$", "dollar"), ("%", "_perc_"), ("^", "_carrot_"), ("&", "_and_"),
    ("*", "_star_"), ("+", "_plus"), ("=", "_equals"), ("\\", "_per_"), ("{", "_leftbracket_"),
    ("}", "_rightbracket_"), ("[", "_leftbracket_"), ("]", "_rightbracket_"), ("?", "_question"),
    ("<", "_less_"), (">", "_more_"), (",", "_"), (".", "_"),
]

# Extra replacements applied before the scrub list when run-info headers
# are converted to column names.
RUNINFO_REPLACEMENTS = [
    ("i_d", "id"), ("s_r_a", "sra"), ("e_b_i", "ebi"), ("s_r_r", "srr"), ("m_b", "mb"),
]

# Spellings read as true, false and missing in sample sheets.
TRUE_TOKENS = ["true", "yes", "y", "Yes", "Y", "YES"]
FALSE_TOKENS = ["false", "no", "n", "No", "N", "NO"]
NULL_TOKENS = [
    "Unknown", "Unspecified", "no_data", "not applicable", "Missing: not collected",
    "Missing: not provided", "not collected", "not provided", "restricted_access",
]

#: Optional sign, digits, optional decimals.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_all(c: Column | str, pairs: list[tuple[str, str]]) -> Column:
    """Apply literal replace-all passes in order."""
    return reduce(lambda acc, p: F.replace(acc, F.lit(p[0]), F.lit(p[1])), pairs, _as_col(c))


def scrub(c: Column | str, custom: list[tuple[str, str]] | None = None) -> Column:
    """Custom replacements, then the fixed scrub list; case is kept."""
    return replace_all(c, list(custom or []) + SCRUB_REPLACEMENTS)


def split_caps(c: Column | str) -> Column:
    """Join the matches of an upper-case letter followed by non-capitals with '_'.

    Text before the first capital is lost; text without capitals is unchanged.
    """
    col = _as_col(c)
    joined = F.array_join(F.regexp_extract_all(col, F.lit("[A-Z][^A-Z]*"), 0), "_")
    return F.when(col.isNull(), F.lit(None)).when(joined == "", col).otherwise(joined)


def runinfo_header(c: Column | str) -> Column:
    """Column name of a CamelCase run-info header."""
    return scrub(F.lower(split_caps(c)), RUNINFO_REPLACEMENTS)


def decode_xml_entities(c: Column | str) -> Column:
    """Decode the five predefined XML entities (ampersand last)."""
    return replace_all(c, [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                           ("&amp;", "&")])


def decode_html_text(c: Column | str) -> Column:
    """Decode common HTML entities; non-breaking spaces become plain spaces."""
    return replace_all(c, [("&nbsp;", " "), ("\u00a0", " "), ("&lt;", "<"), ("&gt;", ">"),
                           ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"),
                           ("&amp;", "&")])


def strip_tags(c: Column | str) -> Column:
    """Remove markup tags, keeping the text between them."""
    return F.regexp_replace(_as_col(c), "<[^>]*>", "")


def html_text(c: Column | str) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, trimmed."""
    return F.trim(decode_html_text(strip_tags(c)))


def coerce_bool(c: Column | str) -> Column:
    """True/false for the recognised spellings, null for anything else."""
    col = _as_col(c)
    return (F.when(col.isin(TRUE_TOKENS), F.lit(True))
            .when(col.isin(FALSE_TOKENS), F.lit(False)))


def coerce_number(c: Column | str) -> Column:
    """A double for numeric text (comma decimals accepted), else null."""
    col = _as_col(c)
    dotted = F.replace(col, F.lit(","), F.lit("."))
    return (F.when(col.isin(NULL_TOKENS), F.lit(None).cast("double"))
            .when(dotted.rlike(NUMBER_PATTERN), dotted.cast("double")))


def is_number(c: Column | str) -> Column:
    return _as_col(c).rlike(NUMBER_PATTERN)


def first_match(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The first regex match group, or null when the pattern does not occur.

    Unlike ``regexp_extract`` this keeps an empty match apart from no match.
    """
    return F.try_element_at(F.regexp_extract_all(_as_col(c), F.lit(pattern), group), F.lit(1))


def all_matches(c: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(_as_col(c), F.lit(pattern), group)
