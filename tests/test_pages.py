"""Page extraction: pages rendered from known rows extract back to those rows.

All names, ids, addresses and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from amplicore.operators import biblio as bib

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2021, 1, 1)
HOST = "https://citations.example.test"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


def _card(user, name, aff, email, cited, interests):
    eml = f'<div class="gs_ai_eml">Verified email at {email}</div>' if email else ""
    cby = f'<div class="gs_ai_cby">Cited by {cited}</div>' if cited is not None else ""
    ints = "".join(f'<a class="gs_ai_one_int" href="/x">{i}</a>' for i in interests)
    return (f'<div class="gsc_1usr"><h3 class="gs_ai_name"><a href="/citations?hl=en&amp;user={user}">{name}</a>'
            f'</h3><div class="gs_ai_aff">{aff}</div>{eml}{cby}<div class="gs_ai_int">{ints}</div></div>')


def test_author_cards_and_matching(spark):
    search = f"{HOST}/citations?view_op=search_authors&mauthors=Ada+Quux&hl=en"
    old = "<html><body><div id='gsc_sa_ccl'></div></body></html>"
    body = ("<html><body><div id='gsc_sa_ccl'>"
            + _card("u1", "Ada Quux", "North&nbsp;&amp; Lab", "north.example.edu", 12, ["soil", "dna"])
            + _card("u2", "Ada Quux Jr", "South Lab", None, None, [])
            + _card("u3", "Ada Q", "East Lab", "east.example.edu", 3, ["x"])
            + "</div></body></html>")
    pages = _pages(spark, [(search, T0, old), (search, T1, body)])
    cards = {r["pos"]: r for r in bib.extract_author_cards(pages).collect()}
    assert len(cards) == 3
    assert cards[0]["author_id"] == "u1" and cards[0]["affiliation"] == "North & Lab"
    assert cards[0]["email"] == "@north.example.edu" and cards[0]["interests"] == ["soil", "dna"]
    assert cards[0]["citedby"] == 12 and cards[0]["query"] == "Ada Quux"
    assert cards[1]["email"] is None and cards[1]["citedby"] is None and cards[1]["interests"] == []
    names = spark.createDataFrame([("Ada Quux",), ("Nobody Here",)], "name string")
    matched = bib.match_authors(names, bib.extract_author_cards(pages), ["example.edu"]).collect()
    assert [(r["name"], r["author_id"]) for r in matched] == [("Ada Quux", "u3")]


def _profile(user, cstart, metrics, years, counts, pubs, live):
    std = "".join(f'<td class="gsc_rsb_std">{m}</td>' for m in metrics)
    yrs = "".join(f'<span class="gsc_g_t">{y}</span>' for y in years)
    bars = "".join(f'<a class="gsc_g_a"><span class="gsc_g_al">{c}</span></a>' for c in counts)
    rows = "".join(
        f'<tr class="gsc_a_tr"><td class="gsc_a_t"><a data-href="/citations?view_op=view_citation&amp;user={user}'
        f'&amp;citation_for_view={user}:{pid}" class="gsc_a_at">{title}</a></td><td class="gsc_a_c">'
        f'<a href="/scholar?cites=1" class="gsc_a_ac gs_ibl">{cites}</a></td><td class="gsc_a_y">'
        f'<span class="gsc_a_h gsc_a_hc gs_ibl">{year}</span></td></tr>' for pid, title, cites, year in pubs)
    button = (f"""<button type="button" id="gsc_bpf_more" onclick="window.location='/citations?user={user}"""
              f"""\\x26cstart={cstart + 100}\\x26pagesize=100'">""" if live
              else '<button type="button" id="gsc_bpf_more" disabled="">')
    return (f'<html><body><div id="gsc_prf_in">Ada Quux</div><div class="gsc_prf_il">North Lab</div>'
            f'<div class="gsc_prf_il" id="gsc_prf_ivh">Verified email at north.example.edu</div>'
            f'<a class="gsc_prf_inta gs_ibl">soil</a><table id="gsc_rsb_st">{std}</table>{yrs}{bars}'
            f'<div class="gsc_rsb_a_desc"><a href="/citations?user=c9&amp;hl=en">Bo Zed</a>'
            f'<span class="gsc_rsb_a_ext">Zed Institute</span></div>'
            f"<table id='gsc_a_t'>{rows}</table>{button}<span>Show more</span></button></body></html>")


def test_profiles_years_publications_and_next_pages(spark):
    u = f"{HOST}/citations?user=u1&hl=en&cstart=0&pagesize=100"
    u2 = f"{HOST}/citations?user=u1&hl=en&cstart=100&pagesize=100"
    v = f"{HOST}/citations?user=u9&hl=en&cstart=0&pagesize=100"
    pages = _pages(spark, [
        (u, T0, _profile("u1", 0, [50, 40, 7, 6, 5, 4], [2019, 2020, 2021], [3, 4], [("p1", "First", 9, 2019)], True)),
        (u2, T0, _profile("u1", 100, [], [], [], [("p2", "Second", "", "")], False)),
        (v, T0, _profile("u9", 0, [], [2020], [1], [], True)),
    ])
    cards = spark.createDataFrame([("q", 0, "u9", "x", None, None, [], 33, "s")],
                                  "query string, pos int, author_id string, name string, affiliation string, "
                                  "email string, interests array<string>, citedby long, url string")
    prof = {r["author_id"]: r for r in bib.extract_profiles(pages, cards).collect()}
    assert (prof["u1"]["citedby"], prof["u1"]["hindex"], prof["u1"]["i10index5y"]) == (50, 7, 4)
    assert prof["u1"]["affiliation"] == "North Lab" and prof["u1"]["interests"] == ["soil"]
    assert (prof["u9"]["citedby"], prof["u9"]["citedby5y"], prof["u9"]["hindex"]) == (33, None, 0)
    years = sorted((r["author_id"], r["year"], r["n"]) for r in bib.cites_per_year(pages).collect())
    assert years == [("u1", 2019, 3), ("u1", 2020, 4), ("u9", 2020, 1)]
    pubs = {r["pub_id"]: r for r in bib.profile_publications(pages).collect()}
    assert pubs["u1:p1"]["citedby"] == 9 and pubs["u1:p2"]["citedby"] is None and pubs["u1:p2"]["year"] is None
    co = bib.coauthor_edges(pages).collect()
    assert {(r["author_id"], r["coauthor_id"], r["coauthor_name"], r["coauthor_affiliation"]) for r in co} == {
        ("u1", "c9", "Bo Zed", "Zed Institute"), ("u9", "c9", "Bo Zed", "Zed Institute")}
    nxt = {r["page_url"]: (r["next_url"], r["collected"]) for r in bib.next_pages(pages).collect()}
    assert nxt[u] == (f"{HOST}/citations?user=u1&cstart=100&pagesize=100", True)
    assert nxt[v] == (f"{HOST}/citations?user=u9&cstart=100&pagesize=100", False)
    assert u2 not in nxt


def test_search_results_details_and_patents(spark):
    res = f"{HOST}/scholar?cites=C1&start=0"
    block = ('<div class="gs_ri"><h3 class="gs_rt"><span class="gs_ctg2">[PDF]</span> '
             '<a href="https://j.example.org/a?x=1&amp;y=2">A title</a></h3>'
             '<div class="gs_a">Ann One, Bob Two - Journal, 2010 - example.org</div>'
             '<div class="gs_rs">some&nbsp;text</div><div class="gs_fl"><a href="/scholar?cites=777">Cited by 5</a>'
             '<a href="/scholar.bib?q=info:Z">Import into BibTeX</a></div></div>')
    detail = f"{HOST}/citations?view_op=view_citation&user=u1&citation_for_view=u1:p1"
    dhtml = ('<html><body><div id="gsc_vcd_title"><a class="gsc_vcd_title_link" href="https://j.example.org/p1">'
             'Paper</a></div><div class="gs_scl"><div class="gsc_vcd_field">Authors</div>'
             '<div class="gsc_vcd_value">Ann One, Bob Two</div></div><div class="gs_scl">'
             '<div class="gsc_vcd_field">Publication date</div><div class="gsc_vcd_value">2018/3</div></div>'
             '<div class="gs_scl"><div class="gsc_vcd_field">Description</div>'
             '<div class="gsc_vcd_value">Abstract We did it</div></div></body></html>')
    patent = ("https://patents.example.test/?inventor=Ada+Quux&before=priority:20191231&after=priority:20190101")
    phtml = "<html><head><script>var c='A1NCDId';</script></head><body data-x='B2NCDId,C3NCDId;D4NCDId'>" + \
        "".join(f'<a href="/p/{i}" data-id="{i}NCDId">x</a>' for i in range(3)) + "</body></html>"
    pages = _pages(spark, [(res, T0, f"<html><body>{block}{block}</body></html>"), (detail, T0, dhtml),
                           (patent, T0, phtml)])
    rows = bib.search_results(pages).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r["title"], r["url"], r["authors"], r["abstract"]) == (
        "A title", "https://j.example.org/a?x=1&y=2", "Ann One and Bob Two", "some text")
    assert (r["bibtex_url"], r["citedby"], r["cites_id"]) == ("/scholar.bib?q=info:Z", 5, "777")
    edges = bib.citation_edges(bib.search_results(pages)).collect()
    assert [(e["cited_id"], e["citing_url"]) for e in edges] == [("C1", "https://j.example.org/a?x=1&y=2")]
    d = bib.extract_publication_details(pages).collect()[0]
    assert (d["pub_id"], d["title"], d["author"], d["year"], d["abstract"], d["journal"]) == (
        "u1:p1", "Paper", "Ann One and Bob Two", 2018, "We did it", None)
    counts = {(c["name"], c["year"]): c["n"] for c in bib.patent_counts(pages).collect()}
    assert counts == {("Ada Quux", 2019): 3, (None, 2019): 3}
