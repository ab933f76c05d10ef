"""Bibliometric jobs over a roster and saved pages.

Each job takes ``(spark, data_dir)`` and reads ``roster`` and
``web_pages``. With the session setting ``amplicore.output.dir`` set,
:func:`faculty_report` also writes the author table as a TSV file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.operators import biblio as bib
from amplicore.operators.sheets import tsv_cell, write_named_files
from amplicore.session import output_dir
from amplicore.sources.tables import read_table

#: Email domains that identify the institution's authors.
DOMAINS = ["example.edu"]
PATENT_YEARS = list(range(2016, 2022))
PATENT_SEARCH_URL = "https://patents.example.test/"


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def _names(spark, data_dir) -> DataFrame:
    return bib.read_roster(read_table(spark, data_dir, "roster"))


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(spark, data_dir)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.request_grid(_names(spark, data_dir), PATENT_YEARS, PATENT_SEARCH_URL)


def extract_author_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.extract_author_cards(_pages(spark, data_dir)).drop("url")


def match_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = bib.extract_author_cards(_pages(spark, data_dir))
    return bib.match_authors(_names(spark, data_dir), cards, DOMAINS)


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return bib.extract_profiles(pages, bib.extract_author_cards(pages)).drop("url")


def cites_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.cites_per_year(_pages(spark, data_dir))


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.coauthor_edges(_pages(spark, data_dir))


def profile_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.profile_publications(_pages(spark, data_dir))


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.search_results(_pages(spark, data_dir))


def publication_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.extract_publication_details(_pages(spark, data_dir))


def merge_bibtex(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return bib.merge_bibtex(bib.search_results(pages), bib.bibtex_entries(read_table(spark, data_dir, "bibtex_pages")))


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.citation_edges(bib.search_results(_pages(spark, data_dir)))


def next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.next_pages(_pages(spark, data_dir))


def citation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    profiles = bib.extract_profiles(pages, bib.extract_author_cards(pages))
    return bib.citation_totals(profiles, bib.cites_per_year(pages))


def _publication_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = _pages(spark, data_dir)
    cards = bib.extract_author_cards(pages)
    matched = bib.match_authors(_names(spark, data_dir), cards, DOMAINS)
    table = bib.publication_table(matched, bib.extract_profiles(pages, cards),
                                  bib.profile_publications(pages), bib.cites_per_year(pages))
    return matched, table


def publication_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publication_table(spark, data_dir)[1]


def patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bib.patent_counts(_pages(spark, data_dir))


REPORT_COLUMNS = ["name", "author_id", "affiliation", "email", "interests", "url", "n_publications",
                  "total_citations", "cites_by_year"]


def faculty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation table of the roster; with an output folder, written as a TSV file."""
    matched, table = _publication_table(spark, data_dir)
    report = matched.select("name", "author_id").join(table, "author_id").select(*REPORT_COLUMNS)
    target = output_dir(spark, "faculty_report")
    if target:
        years = F.array_join(F.transform(F.map_entries("cites_by_year"),
                                         lambda e: F.concat_ws(":", e["key"], e["value"])), ";")
        cells = [tsv_cell(F.col(c)) for c in REPORT_COLUMNS[:-1]] + [tsv_cell(years)]
        lines = report.select(F.lit("faculty_report.tsv").alias("file_name"), F.col("name").alias("line_ord"),
                              F.concat_ws("\t", *cells).alias("line"))
        header = spark.createDataFrame([("faculty_report.tsv", "", "\t".join(REPORT_COLUMNS))],
                                       "file_name string, line_ord string, line string")
        write_named_files(lines.unionByName(header), os.path.join(target, "reports"))
    return report


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the input tables stating what the jobs above return; the
# tests compare each job with its statement.

ROSTER_NAMES_SQL = """SELECT name, min(line_no) AS first_line
FROM (SELECT regexp_replace(full_name, '^[ ,]+|[ ,]+$', '', 'g') AS name, line_no FROM roster)
WHERE name <> '' GROUP BY 1"""

PATENT_COUNTS_SQL = """WITH latest AS (
  SELECT url, arg_max(html, fetched_at) AS html FROM web_pages
  WHERE regexp_matches(url, '^[a-zA-Z]+://patents\\.') GROUP BY url),
per_page AS (
  SELECT replace(regexp_extract(url, '[?&]inventor=([^&#]*)', 1), '+', ' ') AS name,
         CAST(regexp_extract(url, 'before=priority:([0-9]{4})', 1) AS INTEGER) AS year,
         len(list_filter(regexp_split_to_array(html, '[;,<>/"'' \n]'), lambda t: ends_with(t, 'NCDId'))) - 4 AS n
  FROM latest)
SELECT name, year, sum(n) AS n FROM per_page GROUP BY ALL
UNION ALL
SELECT NULL AS name, year, sum(n) AS n FROM per_page GROUP BY year"""


def _text_sql(fragment: str) -> str:
    """Visible text of an HTML fragment: tags removed, entities decoded, U+00A0 as space, trimmed."""
    stripped = f"regexp_replace({fragment}, '<[^>]*>', '', 'g')"
    for old, new in [("&nbsp;", " "), ("\u00a0", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                     ("&#39;", "''"), ("&#x27;", "''"), ("&apos;", "''"), ("&amp;", "&")]:
        stripped = f"replace({stripped}, '{old}', '{new}')"
    return f"trim({stripped})"


def _number_sql(text: str) -> str:
    return f"TRY_CAST(regexp_extract_all({text}, '(-?[0-9]+)', 1)[1] AS BIGINT)"


_PROFILE_PAGES_CTE = """profile_pages AS (
  SELECT url, max(fetched_at) AS fetched_at, arg_max(html, fetched_at) AS html FROM web_pages
  WHERE contains(url, 'citations?user=') GROUP BY url),
first_pages AS (
  SELECT regexp_extract(url, '[?&]user=([^&#]*)', 1) AS author_id, arg_max(html, fetched_at) AS html,
         arg_max(url, fetched_at) AS url
  FROM profile_pages WHERE contains(url, 'cstart=0') GROUP BY 1)"""

CITES_PER_YEAR_SQL = f"""WITH {_PROFILE_PAGES_CTE},
bars AS (SELECT author_id,
                regexp_extract_all(html, '(?s)<[a-z]+[^>]*class="gsc_g_t"[^>]*>(.*?)</[a-z]+>', 1) AS years,
                regexp_extract_all(html, '(?s)<[a-z]+[^>]*class="gsc_g_al"[^>]*>(.*?)</[a-z]+>', 1) AS counts
         FROM first_pages),
pairs AS (SELECT author_id, unnest(years[1:least(len(years), len(counts))]) AS y,
                 unnest(counts[1:least(len(years), len(counts))]) AS c FROM bars)
SELECT author_id, {_number_sql(_text_sql('y'))}::INT AS year, {_number_sql(_text_sql('c'))} AS n FROM pairs"""

PROFILE_PUBLICATIONS_SQL = f"""WITH {_PROFILE_PAGES_CTE},
rows AS (SELECT regexp_extract(url, '[?&]user=([^&#]*)', 1) AS author_id, url,
                unnest(regexp_extract_all(html, '(?s)<tr[^>]*class="gsc_a_tr"[^>]*>(.*?)</tr>', 1)) AS r
         FROM profile_pages),
pubs AS (SELECT author_id, url, regexp_extract(r, 'citation_for_view=([^&"''#]+)', 1) AS pub_id,
                {_text_sql("regexp_extract(r, '(?s)<a[^>]*class=\"gsc_a_at\"[^>]*>(.*?)</a>', 1)")} AS title,
                {_number_sql(_text_sql("regexp_extract(r, '(?s)<a[^>]*class=\"gsc_a_ac[^\"]*\"[^>]*>(.*?)</a>', 1)"))}
                  AS citedby,
                {_number_sql(_text_sql("regexp_extract(r, '(?s)<span[^>]*class=\"gsc_a_h[^\"]*\"[^>]*>(.*?)</span>', 1)"))}::INT
                  AS year
         FROM rows)
SELECT author_id, pub_id, arg_min(title, url) AS title, arg_min(citedby, url) AS citedby, arg_min(year, url) AS year
FROM pubs WHERE pub_id <> '' GROUP BY author_id, pub_id"""


def _inner_sql(fragment: str, tag: str, name: str) -> str:
    """Inner HTML of the first ``<tag>`` whose class holds ``name`` as a word, or null."""
    return (f"regexp_extract_all({fragment}, "
            f"'(?s)<{tag}[^>]*class=\"(?:[^\"]*\\s)?{name}(?:\\s[^\"]*)?\"[^>]*>(.*?)</{tag}>', 1)[1]")


AUTHOR_CARDS_CTE = f"""search_pages AS (
  SELECT url, arg_max(html, fetched_at) AS html FROM web_pages
  WHERE contains(url, 'view_op=search_authors') GROUP BY url),
split_pages AS (
  SELECT url, regexp_split_to_array(html, '<div[^>]*class="(?:[^"]*\\s)?gsc_1usr(?:\\s[^"]*)?"[^>]*>') AS parts
  FROM search_pages),
raw_cards AS (
  SELECT url, replace(regexp_extract(url, '[?&]mauthors=([^&#]*)', 1), '+', ' ') AS query,
         unnest(parts[2:]) AS card, unnest(range(len(parts) - 1))::INT AS pos FROM split_pages),
cards AS (
  SELECT query, pos,
         regexp_extract_all({_inner_sql('card', 'h3', 'gs_ai_name')}, 'user=([^&"''#]+)', 1)[1] AS author_id,
         {_text_sql(_inner_sql('card', 'h3', 'gs_ai_name'))} AS name,
         {_text_sql(_inner_sql('card', 'div', 'gs_ai_aff'))} AS affiliation,
         replace({_text_sql(_inner_sql('card', 'div', 'gs_ai_eml'))}, 'Verified email at ', '@') AS email,
         list_transform(regexp_extract_all(card, '(?s)<a[^>]*class="gs_ai_one_int"[^>]*>(.*?)</a>', 1),
                        lambda t: {_text_sql('t')}) AS interests,
         TRY_CAST(regexp_extract_all({_text_sql(_inner_sql('card', 'div', 'gs_ai_cby'))}, 'Cited by ([0-9]+)', 1)[1]
                  AS BIGINT) AS citedby,
         url
  FROM raw_cards)"""

AUTHOR_CARDS_SQL = f"""WITH {AUTHOR_CARDS_CTE}
SELECT query, pos, author_id, name, affiliation, email, interests, citedby FROM cards"""

MATCHED_AUTHORS_SQL = f"""WITH {AUTHOR_CARDS_CTE},
names AS ({ROSTER_NAMES_SQL})
SELECT n.name, arg_max(c.author_id, (c.pos, c.url)) AS author_id, arg_max(c.email, (c.pos, c.url)) AS email
FROM names n JOIN cards c ON c.query = n.name
WHERE contains(c.email, 'example.edu') GROUP BY n.name"""

RESULTS_CTE = f"""result_pages AS (
  SELECT url, arg_max(html, fetched_at) AS html FROM web_pages WHERE contains(url, '/scholar?cites=') GROUP BY url),
split_results AS (
  SELECT url, regexp_split_to_array(html, '<div[^>]*class="(?:[^"]*\\s)?gs_ri(?:\\s[^"]*)?"[^>]*>') AS parts
  FROM result_pages),
blocks AS (SELECT url AS page_url, unnest(parts[2:]) AS b, unnest(range(len(parts) - 1))::INT AS pos
           FROM split_results),
results AS (
  SELECT page_url, pos,
         trim(regexp_replace({_text_sql(_inner_sql('b', 'h3', 'gs_rt'))}, '^\\s*\\[[^\\]]*\\]\\s*', '')) AS title,
         {_text_sql("regexp_extract_all(" + _inner_sql('b', 'h3', 'gs_rt') + ", '<a[^>]*href=\"([^\"]*)\"', 1)[1]")}
           AS url,
         replace(split_part({_text_sql(_inner_sql('b', 'div', 'gs_a'))}, ' - ', 1), ', ', ' and ') AS authors,
         {_text_sql(_inner_sql('b', 'div', 'gs_rs'))} AS abstract,
         {_text_sql("regexp_extract_all(b, '<a[^>]*href=\"([^\"]*)\"[^>]*>\\s*Import into BibTeX\\s*</a>', 1)[1]")}
           AS bibtex_url,
         TRY_CAST(regexp_extract_all(b, '<a[^>]*href="[^"]*cites=[^"]*"[^>]*>\\s*Cited by ([0-9]+)\\s*</a>', 1)[1]
                  AS BIGINT) AS citedby,
         regexp_extract_all(b, '<a[^>]*href="[^"]*cites=([^&#"]+)[^"]*"[^>]*>\\s*Cited by [0-9]+\\s*</a>', 1)[1]
           AS cites_id
  FROM blocks)"""

SEARCH_RESULTS_SQL = f"""WITH {RESULTS_CTE}
SELECT * FROM results"""

CITATION_EDGES_SQL = f"""WITH {RESULTS_CTE}
SELECT regexp_extract(page_url, 'cites=([^&#]+)', 1) AS cited_id, url AS citing_url,
       arg_min(title, (page_url, pos)) AS citing_title
FROM results GROUP BY 1, 2"""

COAUTHOR_EDGES_SQL = f"""WITH {_PROFILE_PAGES_CTE},
blocks AS (SELECT author_id,
                  unnest(regexp_extract_all(html, '(?s)<div[^>]*class="gsc_rsb_a_desc"[^>]*>(.*?)</div>', 1)) AS b
           FROM first_pages)
SELECT DISTINCT author_id,
       regexp_extract_all({_text_sql("regexp_extract_all(b, '<a[^>]*href=\"([^\"]*)\"', 1)[1]")}, 'user=([^&#]+)', 1)[1]
         AS coauthor_id,
       {_text_sql("regexp_extract_all(b, '(?s)<a[^>]*>(.*?)</a>', 1)[1]")} AS coauthor_name,
       {_text_sql(_inner_sql('b', '[a-z]+', 'gsc_rsb_a_ext'))} AS coauthor_affiliation
FROM blocks"""


PROFILES_CTE = f"""{_PROFILE_PAGES_CTE}, {AUTHOR_CARDS_CTE},
card_cites AS (SELECT author_id, max(citedby) AS card_citedby FROM cards GROUP BY 1),
profile_cells AS (
  SELECT author_id, url,
         {_text_sql("regexp_extract_all(html, '(?s)<div[^>]*id=\"gsc_prf_in\"[^>]*>(.*?)</div>', 1)[1]")} AS name,
         {_text_sql(_inner_sql('html', 'div', 'gsc_prf_il'))} AS affiliation,
         list_transform(regexp_extract_all(html, '(?s)<a[^>]*class="(?:[^"]*\\s)?gsc_prf_inta(?:\\s[^"]*)?"[^>]*>(.*?)</a>', 1),
                        lambda t: {_text_sql('t')}) AS interests,
         list_transform(regexp_extract_all(html, '(?s)<td[^>]*class="gsc_rsb_std"[^>]*>(.*?)</td>', 1),
                        lambda t: {_number_sql(_text_sql('t'))}) AS cells
  FROM first_pages),
profiles AS (
  SELECT p.author_id, p.url, p.name, p.affiliation, p.interests,
         CASE WHEN len(cells) > 0 THEN cells[1] ELSE c.card_citedby END AS citedby,
         CASE WHEN len(cells) > 0 THEN cells[2] END AS citedby5y,
         CASE WHEN len(cells) > 0 THEN cells[3] ELSE 0 END AS hindex,
         CASE WHEN len(cells) > 0 THEN cells[4] ELSE 0 END AS hindex5y,
         CASE WHEN len(cells) > 0 THEN cells[5] ELSE 0 END AS i10index,
         CASE WHEN len(cells) > 0 THEN cells[6] ELSE 0 END AS i10index5y
  FROM profile_cells p LEFT JOIN card_cites c USING (author_id))"""

PROFILES_SQL = f"""WITH {PROFILES_CTE}
SELECT author_id, name, affiliation, interests, citedby, citedby5y, hindex, hindex5y, i10index, i10index5y
FROM profiles"""

CITATION_TOTALS_SQL = f"""WITH {PROFILES_CTE}, yearly AS ({CITES_PER_YEAR_SQL})
SELECT 'author_year' AS level, author_id, year, n FROM yearly
UNION ALL SELECT 'author', author_id, NULL, citedby FROM profiles
UNION ALL SELECT 'year', NULL, year, sum(n) FROM yearly GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, sum(citedby) FROM profiles"""

PUBLICATION_TABLE_CTE = f"""{PROFILES_CTE},
matched AS ({MATCHED_AUTHORS_SQL}),
yearly AS ({CITES_PER_YEAR_SQL}),
pubs AS ({PROFILE_PUBLICATIONS_SQL}),
authors AS (SELECT author_id, arg_min(email, name) AS email FROM matched GROUP BY 1),
n_pubs AS (SELECT author_id, count(*) AS n FROM pubs GROUP BY 1),
years AS (SELECT author_id, map(list(year ORDER BY year), list(n ORDER BY year)) AS m FROM yearly
          WHERE year BETWEEN 1970 AND 2021 AND n IS NOT NULL GROUP BY 1),
publication_rows AS (
  SELECT a.author_id, p.affiliation, a.email, array_to_string(p.interests, ', ') AS interests, p.url,
         coalesce(np.n, 0) AS n_publications, p.citedby AS total_citations,
         CASE WHEN p.author_id IS NOT NULL THEN coalesce(y.m, MAP {{}}::MAP(INTEGER, BIGINT)) END AS cites_by_year
  FROM authors a LEFT JOIN profiles p USING (author_id) LEFT JOIN n_pubs np USING (author_id)
  LEFT JOIN years y USING (author_id))"""

PUBLICATION_TABLE_SQL = f"""WITH {PUBLICATION_TABLE_CTE}
SELECT * FROM publication_rows"""

FACULTY_REPORT_SQL = f"""WITH {PUBLICATION_TABLE_CTE}
SELECT m.name, r.* FROM matched m JOIN publication_rows r USING (author_id)"""

NEXT_PAGES_SQL = f"""WITH {_PROFILE_PAGES_CTE},
buttons AS (SELECT url, regexp_extract_all(html, '<button[^>]*id="gsc_bpf_more"[^>]*>', 0)[1] AS tag FROM profile_pages),
live AS (
  SELECT url AS page_url,
         regexp_extract(url, '^([a-zA-Z]+://[^/]+)', 1)
           || replace(regexp_extract(tag, 'onclick="[^"]*location=''([^'']*)''', 1), '\\x26', '&') AS next_url
  FROM buttons
  WHERE tag IS NOT NULL AND NOT regexp_matches(tag, '\\bdisabled\\b')
    AND regexp_extract(tag, 'onclick="[^"]*location=''([^'']*)''', 1) <> ''),
saved AS (SELECT DISTINCT regexp_extract(url, '[?&]user=([^&#]*)', 1) AS u,
                          regexp_extract(url, '[?&]cstart=([^&#]*)', 1) AS c
          FROM web_pages WHERE contains(url, 'citations?user='))
SELECT page_url, next_url, EXISTS (SELECT 1 FROM saved s WHERE s.u = regexp_extract(next_url, '[?&]user=([^&#]*)', 1)
                                   AND s.c = regexp_extract(next_url, '[?&]cstart=([^&#]*)', 1)) AS collected
FROM live"""


def _field_sql(label: str) -> str:
    """Raw HTML of the value labelled ``label`` on a detail page, or null."""
    return (f"regexp_extract_all(html, '(?s)<div[^>]*class=\"gsc_vcd_field\"[^>]*>\\s*{label}\\s*</div>\\s*"
            f"<div[^>]*class=\"gsc_vcd_value\"[^>]*>(.*?)</div>', 1)[1]")


PUBLICATION_DETAILS_SQL = f"""WITH details AS (
  SELECT url, arg_max(html, fetched_at) AS html FROM web_pages WHERE contains(url, 'view_op=view_citation') GROUP BY url)
SELECT replace(regexp_extract(url, '[?&]citation_for_view=([^&#]*)', 1), '&amp;', '&') AS pub_id,
       {_text_sql("regexp_extract_all(html, '(?s)<div[^>]*id=\"gsc_vcd_title\"[^>]*>(.*?)</div>', 1)[1]")} AS title,
       {_text_sql("regexp_extract_all(html, '<a[^>]*class=\"gsc_vcd_title_link\"[^>]*href=\"([^\"]*)\"', 1)[1]")} AS url,
       {_text_sql("regexp_extract_all(" + _inner_sql('html', 'div', 'gsc_vcd_title_ggi') + ", '<a[^>]*href=\"([^\"]*)\"', 1)[1]")}
         AS eprint,
       replace({_text_sql(_field_sql('Authors'))}, ', ', ' and ') AS author,
       {_text_sql(_field_sql('Journal'))} AS journal, {_text_sql(_field_sql('Volume'))} AS volume,
       {_text_sql(_field_sql('Issue'))} AS number, {_text_sql(_field_sql('Pages'))} AS pages,
       {_text_sql(_field_sql('Publisher'))} AS publisher,
       TRY_CAST(regexp_extract_all({_text_sql(_field_sql('Publication date'))}, '^([0-9]{{4}})', 1)[1] AS INTEGER) AS year,
       CASE WHEN starts_with({_text_sql(_field_sql('Description'))}, 'Abstract')
            THEN substr({_text_sql(_field_sql('Description'))}, 10) ELSE {_text_sql(_field_sql('Description'))} END
         AS abstract,
       regexp_extract_all({_field_sql('Total citations')}, 'cites=([^&"''#]+)', 1)[1] AS cites_id
FROM details"""
