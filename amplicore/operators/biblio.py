"""Bibliometrics over saved pages: author cards, profiles, publications,
cited-by results, detail pages, patents, and the tables built from them.

Each extractor filters pages by URL kind first (pushed to the scan), keeps
the latest body per URL, then extracts with Column expressions. Repeated
elements become arrays that are exploded with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicore.functions.text import decode_html_text, first_match, html_text
from amplicore.sources.pages import (
    attr, blocks, first_inner, first_text, href_of, inner_html, latest_pages, number, open_tag,
    plus_as_space, texts, url_param)

SEARCH_KIND = "view_op=search_authors"
PROFILE_KIND = "citations?user="
DETAIL_KIND = "view_op=view_citation"
RESULTS_KIND = "/scholar?cites="
PATENT_HOST = r"^[a-zA-Z]+://patents\."

#: Metric cells of a profile, in page order.
METRICS = ["citedby", "citedby5y", "hindex", "hindex5y", "i10index", "i10index5y"]


def _kind(text: str) -> Column:
    return F.col("url").contains(text)


# ---------------------------------------------------------------- roster

def read_roster(roster: DataFrame) -> DataFrame:
    """Distinct names, stripped of spaces and commas at both ends, with their first line."""
    name = F.regexp_replace("full_name", r"^[ ,]+|[ ,]+$", "")
    return (roster.select(name.alias("name"), "line_no").where(F.col("name") != "")
            .groupBy("name").agg(F.min("line_no").alias("first_line")))


def request_grid(names: DataFrame, years: list[int], base_url: str) -> DataFrame:
    """One patent search URL per name and year (years generated per row, no join)."""
    grid = names.select("name", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    inventor = F.url_encode("name")
    url = F.format_string(f"{base_url}?inventor=%s&before=priority:%d1231&after=priority:%d0101",
                          inventor, F.col("year"), F.col("year"))
    return grid.select("name", F.col("year").cast("int"), url.alias("url"))


# ----------------------------------------------------------- author cards

def extract_author_cards(pages: DataFrame) -> DataFrame:
    """One row per hit card of the author-search pages."""
    latest = latest_pages(pages, _kind(SEARCH_KIND))
    cards = latest.select(
        plus_as_space(url_param(F.col("url"), "mauthors")).alias("query"), "url",
        F.posexplode(blocks(F.col("html"), "gsc_1usr")).alias("pos", "card"))
    card = F.col("card")
    email = first_text(card, "gs_ai_eml")
    return cards.select(
        "query", F.col("pos").cast("int"),
        first_match(first_inner(card, "gs_ai_name"), r"user=([^&\"'#]+)").alias("author_id"),
        first_text(card, "gs_ai_name").alias("name"),
        first_text(card, "gs_ai_aff").alias("affiliation"),
        F.replace(email, F.lit("Verified email at "), F.lit("@")).alias("email"),
        texts(card, "gs_ai_one_int", "a").alias("interests"),
        first_match(first_text(card, "gs_ai_cby"), r"Cited by ([0-9]+)").try_cast("long").alias("citedby"),
        "url")


def match_authors(names: DataFrame, cards: DataFrame, domains: list[str]) -> DataFrame:
    """Per roster name, the card with a listed email domain; the greatest position wins."""
    has_domain = F.lit(False)
    for d in domains:
        has_domain = has_domain | F.coalesce(F.col("email").contains(d), F.lit(False))
    hits = cards.where(has_domain).drop("name").withColumnRenamed("query", "name")
    best = (names.select("name").join(hits, "name")
            .groupBy("name").agg(F.max_by(F.struct("author_id", "email"), F.struct("pos", "url")).alias("b")))
    return best.select("name", "b.author_id", "b.email")


# ---------------------------------------------------------------- profiles

def profile_pages(pages: DataFrame, first_only: bool) -> DataFrame:
    cond = _kind(PROFILE_KIND)
    if first_only:
        cond = cond & F.col("url").contains("cstart=0")
    return latest_pages(pages, cond).withColumn("author_id", url_param(F.col("url"), "user"))


def first_profile_pages(pages: DataFrame) -> DataFrame:
    """The latest first page of each author (several URLs per author: latest wins)."""
    firsts = profile_pages(pages, first_only=True)
    return (firsts.groupBy("author_id")
            .agg(F.max_by(F.struct("url", "html"), F.struct("fetched_at", "url")).alias("p"))
            .select("author_id", "p.url", "p.html"))


def extract_profiles(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Name, affiliation, interests and the six metrics of each profile."""
    firsts = first_profile_pages(pages)
    h = F.col("html")
    cells = F.transform(texts(h, "gsc_rsb_std"), lambda t: number(t))
    base = firsts.select("author_id", "url",
                         first_text(h, "gsc_prf_in").alias("name"),
                         first_text(h, "gsc_prf_il").alias("affiliation"),
                         texts(h, "gsc_prf_inta").alias("interests"),
                         cells.alias("cells"))
    card_cites = cards.groupBy("author_id").agg(F.max("citedby").alias("card_citedby"))
    has = F.size("cells") > 0
    metric = {m: F.try_element_at(F.col("cells"), F.lit(i + 1)) for i, m in enumerate(METRICS)}
    out = base.join(card_cites, "author_id", "left").select(
        "author_id", "url", "name", "affiliation", "interests",
        F.when(has, metric["citedby"]).otherwise(F.col("card_citedby")).alias("citedby"),
        F.when(has, metric["citedby5y"]).alias("citedby5y"),
        *[F.when(has, metric[m]).otherwise(F.lit(0)).cast("long").alias(m)
          for m in ["hindex", "hindex5y", "i10index", "i10index5y"]])
    return out.withColumn("citedby", F.col("citedby").cast("long")).withColumn(
        "citedby5y", F.col("citedby5y").cast("long"))


def cites_per_year(pages: DataFrame) -> DataFrame:
    """Citations per year of each profile; labels and bars paired by position."""
    firsts = first_profile_pages(pages)
    h = F.col("html")
    years, counts = texts(h, "gsc_g_t"), texts(h, "gsc_g_al")
    n = F.least(F.size(years), F.size(counts))
    pairs = F.arrays_zip(F.slice(years, 1, n).alias("year"), F.slice(counts, 1, n).alias("n"))
    return (firsts.select("author_id", F.explode(F.when(n > 0, pairs)).alias("p"))
            .select("author_id", number(F.col("p.year")).cast("int").alias("year"),
                    number(F.col("p.n")).alias("n")))


def coauthor_edges(pages: DataFrame) -> DataFrame:
    """Author -> co-author links listed on each first profile page."""
    firsts = first_profile_pages(pages)
    blocks_ = firsts.select("author_id", F.explode(inner_html(F.col("html"), "gsc_rsb_a_desc", "div")).alias("b"))
    b = F.col("b")
    ext = first_text(b, "gsc_rsb_a_ext")
    return blocks_.select(
        "author_id",
        first_match(href_of(b), r"user=([^&#]+)").alias("coauthor_id"),
        html_text(first_match(b, r"(?s)<a\b[^>]*>(.*?)</a>")).alias("coauthor_name"),
        ext.alias("coauthor_affiliation")).distinct()


def profile_publications(pages: DataFrame) -> DataFrame:
    """Publications listed across all pages of each profile, one per author and id."""
    all_pages = profile_pages(pages, first_only=False)
    rows = all_pages.select("author_id", "url", F.explode(inner_html(F.col("html"), "gsc_a_tr", "tr")).alias("r"))
    r = F.col("r")
    pubs = rows.select(
        "author_id", "url",
        decode_html_text(first_match(r, r"citation_for_view=([^&\"'#]+)")).alias("pub_id"),
        first_text(r, "gsc_a_at").alias("title"),
        number(first_text(r, "gsc_a_ac")).alias("citedby"),
        number(first_text(r, "gsc_a_h")).cast("int").alias("year"))
    return (pubs.where(F.col("pub_id").isNotNull())
            .groupBy("author_id", "pub_id")
            .agg(F.min_by(F.struct("title", "citedby", "year"), "url").alias("p"))
            .select("author_id", "pub_id", "p.title", "p.citedby", "p.year"))


def next_pages(pages: DataFrame) -> DataFrame:
    """Profile pages whose next button is live, the URL it leads to, and
    whether that page (same user and cstart) is already saved."""
    all_pages = profile_pages(pages, first_only=False)
    button = open_tag(F.col("html"), "gsc_bpf_more")
    target = F.replace(first_match(attr(button, "onclick"), r"location='([^']*)'"), F.lit("\\x26"), F.lit("&"))
    host = F.regexp_extract("url", r"^([a-zA-Z]+://[^/]+)", 1)
    live = all_pages.where(button.isNotNull() & ~button.rlike(r"\bdisabled\b") & target.isNotNull()).select(
        F.col("url").alias("page_url"), F.concat(host, target).alias("next_url"))
    keyed = live.withColumn("user", url_param(F.col("next_url"), "user")).withColumn(
        "cstart", url_param(F.col("next_url"), "cstart"))
    saved = (pages.where(_kind(PROFILE_KIND)).select(
        url_param(F.col("url"), "user").alias("user"), url_param(F.col("url"), "cstart").alias("cstart"))
        .distinct().withColumn("collected", F.lit(True)))
    return (keyed.join(saved, ["user", "cstart"], "left")
            .select("page_url", "next_url", F.coalesce("collected", F.lit(False)).alias("collected")))


# ------------------------------------------------------ results and details

def search_results(pages: DataFrame) -> DataFrame:
    """One row per result of the cited-by result pages."""
    latest = latest_pages(pages, _kind(RESULTS_KIND))
    res = latest.select(F.col("url").alias("page_url"),
                        F.posexplode(blocks(F.col("html"), "gs_ri")).alias("pos", "b"))
    b = F.col("b")
    rt = first_inner(b, "gs_rt", "h3")
    title = F.trim(F.regexp_replace(html_text(rt), r"^\s*\[[^\]]*\]\s*", ""))
    authors = F.replace(F.substring_index(first_text(b, "gs_a"), " - ", 1), F.lit(", "), F.lit(" and "))
    cited = first_match(b, r"""(<a\b[^>]*\bhref=["'][^"']*cites=[^"']*["'][^>]*>\s*Cited by [0-9]+\s*</a>)""")
    return res.select(
        "page_url", F.col("pos").cast("int"), title.alias("title"), href_of(rt).alias("url"),
        authors.alias("authors"), first_text(b, "gs_rs").alias("abstract"),
        href_of(first_match(b, r"""(<a\b[^>]*>\s*Import into BibTeX\s*</a>)""")).alias("bibtex_url"),
        first_match(cited, r"Cited by ([0-9]+)").try_cast("long").alias("citedby"),
        first_match(href_of(cited), r"cites=([^&#]+)").alias("cites_id"))


def citation_edges(results: DataFrame) -> DataFrame:
    """Citing -> cited edges; repeated edges keep the smallest page and position."""
    edges = results.select(first_match(F.col("page_url"), r"cites=([^&#]+)").alias("cited_id"),
                           F.col("url").alias("citing_url"), "title", "page_url", "pos")
    return (edges.groupBy("cited_id", "citing_url")
            .agg(F.min_by("title", F.struct("page_url", "pos")).alias("citing_title")))


def _labelled(h: Column) -> Column:
    """``(label, value_html)`` pairs of a detail page, in page order."""
    pattern = (r"""(?s)<div\b[^>]*class=["']gsc_vcd_field["'][^>]*>(.*?)</div>\s*"""
               r"""<div\b[^>]*class=["']gsc_vcd_value["'][^>]*>(.*?)</div>""")
    return F.arrays_zip(F.regexp_extract_all(h, F.lit(pattern), 1).alias("label"),
                        F.regexp_extract_all(h, F.lit(pattern), 2).alias("value"))


def _field(pairs: Column, label: str) -> Column:
    """Raw HTML of the first value labelled ``label``."""
    return F.try_element_at(F.filter(pairs, lambda p: html_text(p["label"]) == label), F.lit(1))["value"]


def extract_publication_details(pages: DataFrame) -> DataFrame:
    """The labelled fields of each publication detail page."""
    latest = latest_pages(pages, _kind(DETAIL_KIND))
    h = F.col("html")
    base = latest.select(
        decode_html_text(url_param(F.col("url"), "citation_for_view")).alias("pub_id"),
        first_text(h, "gsc_vcd_title").alias("title"),
        attr(open_tag(h, "gsc_vcd_title_link"), "href").alias("url"),
        href_of(first_inner(h, "gsc_vcd_title_ggi")).alias("eprint"),
        _labelled(h).alias("pairs"))
    def text(label: str) -> Column:
        return html_text(_field(F.col("pairs"), label))
    description = text("Description")
    return base.select(
        "pub_id", "title", "url", "eprint",
        F.replace(text("Authors"), F.lit(", "), F.lit(" and ")).alias("author"),
        text("Journal").alias("journal"), text("Volume").alias("volume"), text("Issue").alias("number"),
        text("Pages").alias("pages"), text("Publisher").alias("publisher"),
        first_match(text("Publication date"), r"^([0-9]{4})").try_cast("int").alias("year"),
        F.when(description.startswith("Abstract"), F.substring(description, 10, 1 << 30))
         .otherwise(description).alias("abstract"),
        first_match(_field(F.col("pairs"), "Total citations"), r"cites=([^&\"'#]+)").alias("cites_id"))


#: A BibTeX field: its name, and its value in braces (nested up to three deep), in quotes or bare. No part backtracks,
#: so values may have any length.
BIBTEX_FIELD = (r"(\w++)\s*+=\s*+(\{(?:[^{}]++|\{(?:[^{}]++|\{[^{}]*+\})*+\})*+\}|"
                r"\"[^\"]*+\"|[^\s,{}\"]++)")


def bibtex_entries(pages: DataFrame) -> DataFrame:
    """``(bibtex_url, fields)``: fields of the first entry of each saved BibTeX page ``(url, fetched_at, bibtex)``.

    The latest fetch of a page counts. ``bibtex_url`` is the link without its
    host. Names are lower-cased, the first of a repeated name counts, and all
    braces and enclosing quotes are removed. A page without any field, such
    as an error page, gives no row.
    """
    latest = pages.groupBy("url").agg(F.max_by("bibtex", F.struct("fetched_at", "bibtex")).alias("bibtex"))
    entry = F.regexp_extract("bibtex", r"(?s)@\w++\s*+\{[^,]*+,((?:(?!\n@).)*+)", 1)
    latest = latest.select("url", F.regexp_extract_all(entry, F.lit(BIBTEX_FIELD), F.lit(0)).alias("found"))
    parts = F.transform("found", lambda f: F.struct(
        F.lower(F.regexp_extract(f, r"^\w++", 0)).alias("key"),
        F.trim(F.regexp_replace(F.regexp_replace(f, r"^\w++\s*+=\s*+\"?+|\"\z", ""), "[{}]", "")).alias("value")))
    latest = latest.select("url", parts.alias("parts"))
    first = F.filter("parts", lambda p, i: F.array_position(F.transform("parts", lambda q: q["key"]), p["key"]) == i + 1)
    return latest.where(F.size("parts") > 0).select(
        F.regexp_replace("url", "^[a-z]+://[^/]+", "").alias("bibtex_url"), F.map_from_entries(first).alias("fields"))


def merge_bibtex(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Search results with fields of their first BibTeX entry overwriting scraped ones."""
    joined = results.join(entries, "bibtex_url", "left")
    def bib(key: str) -> Column:
        return F.element_at(F.col("fields"), F.lit(key))
    return joined.select(
        "page_url", "pos", F.coalesce(bib("title"), F.col("title")).alias("title"),
        F.coalesce(bib("url"), F.col("url")).alias("url"),
        F.coalesce(bib("author"), F.col("authors")).alias("authors"),
        F.coalesce(bib("abstract"), F.col("abstract")).alias("abstract"),
        bib("journal").alias("journal"), bib("year").try_cast("int").alias("year"),
        "bibtex_url", "citedby", "cites_id",
        F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>")).alias("bibtex_fields"))


# -------------------------------------------------------------- patents

def patent_counts(pages: DataFrame, offset: int = 4, suffix: str = "NCDId") -> DataFrame:
    """Patent counts per inventor and year, and per-year totals (null name)."""
    latest = latest_pages(pages, F.col("url").rlike(PATENT_HOST))
    tokens = F.split(F.col("html"), r"""[;,<>/"' \n]""")
    n = F.size(F.filter(tokens, lambda t: t.endswith(suffix))) - offset
    per_page = latest.select(plus_as_space(url_param(F.col("url"), "inventor")).alias("name"),
                             first_match(F.col("url"), r"before=priority:([0-9]{4})").try_cast("int").alias("year"),
                             n.cast("long").alias("n"))
    # one pass: (year, name) rows and per-year totals from a rollup, grand total dropped
    rolled = per_page.rollup("year", "name").agg(F.sum("n").alias("n"), F.grouping_id().alias("g"))
    return rolled.where(F.col("g") != 3).select("name", "year", "n")


# --------------------------------------------------------------- tables

def citation_totals(profiles: DataFrame, yearly: DataFrame) -> DataFrame:
    """Citations by author and year, by author (all-time), by year and overall."""
    author_year = yearly.select(F.lit("author_year").alias("level"), "author_id", "year", "n")
    author = profiles.select(F.lit("author").alias("level"), "author_id",
                             F.lit(None).cast("int").alias("year"), F.col("citedby").alias("n"))
    year = yearly.groupBy("year").agg(F.sum("n").alias("n")).select(
        F.lit("year").alias("level"), F.lit(None).cast("string").alias("author_id"), "year", "n")
    overall = profiles.agg(F.sum("citedby").alias("n")).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("author_id"),
        F.lit(None).cast("int").alias("year"), "n")
    return author_year.unionByName(author).unionByName(year).unionByName(overall).withColumn(
        "n", F.col("n").cast("long"))


def publication_table(matched: DataFrame, profiles: DataFrame, pubs: DataFrame, yearly: DataFrame,
                      first_year: int = 1970, last_year: int = 2021) -> DataFrame:
    """Per matched author: profile fields, publication count, citations and yearly citations."""
    authors = matched.groupBy("author_id").agg(F.min_by("email", "name").alias("email"))
    n_pubs = pubs.groupBy("author_id").agg(F.count(F.lit(1)).alias("n_publications"))
    years = (yearly.where(F.col("year").between(first_year, last_year) & F.col("n").isNotNull())
             .groupBy("author_id").agg(F.map_from_entries(F.array_sort(F.collect_list(
                 F.struct("year", "n")))).alias("cites_by_year")))
    prof = profiles.select("author_id", "affiliation", F.array_join("interests", ", ").alias("interests"),
                           "url", F.col("citedby").alias("total_citations"), F.lit(True).alias("has_profile"))
    out = (authors.join(prof, "author_id", "left").join(n_pubs, "author_id", "left")
           .join(years, "author_id", "left"))
    empty = F.create_map().cast("map<int,bigint>")
    return out.select(
        "author_id", "affiliation", "email", "interests", "url",
        F.coalesce("n_publications", F.lit(0)).cast("long").alias("n_publications"),
        F.col("total_citations").cast("long"),
        F.when(F.col("has_profile"), F.coalesce(F.col("cites_by_year"), empty)).alias("cites_by_year"))
