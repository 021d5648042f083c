import json
import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tessera.plans import indicators as I

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


class TableRows(HTMLParser):
    """Rows of the first table whose class list holds a given class, via the stdlib tokenizer."""

    def __init__(self, css_class):
        super().__init__(convert_charrefs=False)
        self.css_class, self.depth, self.done, self.closed = css_class, 0, False, False
        self.rows, self.cell, self.in_table = [], None, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            if self.in_table:
                self.depth += 1
            elif not self.done and self.css_class in (a.get("class") or "").split():
                self.in_table, self.depth = True, 1
        elif self.in_table and tag == "tr":
            self._end_cell()
            self.rows.append([])
        elif self.in_table and tag in ("td", "th") and self.rows:
            self._end_cell()
            self.cell = [tag, int(a.get("colspan") or 1), []]

    def _end_cell(self):
        if self.cell is not None:
            self.rows[-1].append(self.cell)
            self.cell = None

    def handle_endtag(self, tag):
        if self.in_table and tag in ("td", "th", "tr"):
            self._end_cell()
        if self.in_table and tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._end_cell()
                self.in_table, self.done, self.closed = False, True, True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[2].append(data)

    def handle_entityref(self, name):
        self.handle_data({"nbsp": "\xa0", "amp": "&", "lt": "<", "gt": ">", "quot": '"'}.get(name, f"&{name};"))

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def py_gdp_rows(body):
    p = TableRows("wikitable")
    p.feed(body)
    p.close()
    if not p.closed:
        return []
    out = []
    for row in p.rows[2:]:
        cells = [c for c in row if c[0] == "td"]
        if not cells:
            continue
        vals = []
        for _, span, parts in row:
            vals += ["".join(parts).strip(WS)] * span
        out.append((vals + [None] * 7)[:7])
    return out


def py_refine(country, imf):
    name = re.sub(r"\[.*?\]", "", country).strip(WS)
    if not name:
        return None
    value = None
    if imf is not None and imf != "—":
        txt = re.sub(r"\[.*?\]", "", imf).replace(",", "").strip(WS)
        if re.fullmatch(r"[+-]?[0-9]+", txt):
            value = float((Decimal(txt) / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return name, value


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_gdp_extract_and_refine_match_html_parser(spark, request, data):
    d = request.getfixturevalue(data)
    pages = (spark.read.parquet(f"{d}/web_responses.parquet")
             .filter((F.col("status") == 200) & F.col("url").contains("/wiki/Economies_by_nominal_GDP")).collect())
    expected, refined = [], []
    for p in pages:
        if p.url.split("?")[0].endswith("/wiki/Economies_by_nominal_GDP"):
            for k, vals in enumerate(py_gdp_rows(p.body), start=1):
                expected.append((p.response_id, k, *vals))
                r = py_refine(vals[0], vals[1]) if k > 1 and vals[0] is not None else None
                if r:
                    refined.append((p.response_id, k, *r))
    got = [tuple(r) for r in I.gdp_extract_table(spark, d).drop("pipeline_id").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    got_ref = [(r.response_id, r.row_ordinal, r.country, r.gdp_usd_billion)
               for r in I.refine_gdp_rows(I.extract_gdp_rows(I.landed(spark.read.parquet(f"{d}/web_responses.parquet"), I.GDP_PAGE))).collect()]
    assert sorted(got_ref, key=repr) == sorted(refined, key=repr)


def _page(spark, body, url="https://x.example/wiki/Economies_by_nominal_GDP", rid=1, pipeline=1):
    import datetime as dt
    return spark.createDataFrame([(rid, pipeline, dt.datetime(2024, 1, 1), url, 200, "text/html", body)],
                                 "response_id long, pipeline_id long, requested_at timestamp_ntz, url string, "
                                 "status int, content_type string, body string")


HEAD = ("<tr><th rowspan=2>Country</th><th colspan=2>IMF</th><th colspan=2>WB</th><th colspan=2>UN</th></tr>"
        "<tr><th>F</th><th>Y</th><th>E</th><th>Y</th><th>E</th><th>Y</th></tr>")


def test_extract_edge_cases(spark):
    # Made-up page: decoys in a script and a comment, a colspan dash, entities, a footnote.
    body = ("<script>var t='<table class=\"wikitable\"><tr><td>x</td></tr></table>';</script>"
            "<!-- <table class='wikitable'><tr><td>old</td></tr></table> -->"
            "<table class=\"sortable wikitable\">" + HEAD +
            "<tr><td>World</td><td>100,000</td><td>2023</td><td>1</td><td>2</td><td>3</td><td>4</td></tr>"
            "<tr><td>&nbsp;<a href=x>A&amp;B</a> [n 1]</td><td colspan=\"2\">—</td><td>5</td><td>2022</td><td>6</td><td>2021</td></tr>"
            "<tr><td>C</td><td>1,234,567[n 1]</td><td>2023</td><td>n/a</td><td>2022</td><td>x</td><td>2021</td></tr>"
            "<tr><td> [1] </td><td>12</td><td>2023</td><td>1</td><td>2</td><td>3</td><td>4</td></tr>"
            "</table>")
    ex = I.extract_gdp_rows(_page(spark, body)).orderBy("row_ordinal").collect()
    assert [r.country for r in ex] == ["World", "A&B [n 1]", "C", "[1]"]
    assert (ex[1].imf_forecast, ex[1].imf_year, ex[1].wb_forecast) == ("—", "—", "5")
    ref = {r.country: r.gdp_usd_billion for r in I.refine_gdp_rows(I.extract_gdp_rows(_page(spark, body))).collect()}
    assert ref == {"A&B": None, "C": 1234.57}
    bad = {r.reason for r in I.malformed_gdp_rows(I.extract_gdp_rows(_page(spark, body))).collect()}
    assert bad == {"missing_name"}
    truncated = body[: body.index("</table>")]
    assert I.extract_gdp_rows(_page(spark, truncated)).count() == 0


def test_membership_rules(spark):
    # Made-up region page: a repeated heading keeps its last list, no-break spaces and dots repaired.
    body = ("<div class='nav'><table><tr><th>Menu</th></tr></table></div><div class=\"fancy\"><table>"
            "<tr><th>Africa\xa0</th></tr><tr><td><p>St.Anna\nNorth\xa0\xa0Bel\r\n\xa0Cal\n  \n</p><p>Dor</p></td></tr>"
            "<tr><th>Asia\r\n</th></tr><tr><td><p>Esk</p></td></tr>"
            "<tr><th>Africa</th></tr><tr><td><p>Fin\nFin</p></td></tr>"
            "<tr><th>Orphan</th></tr></table></div>")
    rows = I.extract_membership(_page(spark, body, url="https://x.example/regions/list.html")).collect()
    got = sorted((r.region, r.country) for r in rows)
    assert got == [("Africa", "Fin"), ("Asia", "Esk")]
    body2 = body.replace("<tr><th>Africa</th></tr><tr><td><p>Fin\nFin</p></td></tr>", "")
    rows2 = sorted((r.region, r.country) for r in I.extract_membership(_page(spark, body2, url="https://x.example/regions/list.html")).collect())
    assert rows2 == [("Africa", "Cal"), ("Africa", "Dor"), ("Africa", "North Bel"), ("Africa", "St Anna"), ("Asia", "Esk")]


def test_top5_average_null_handling(spark):
    joined = spark.createDataFrame([(1, "R", "a", 300.0, 1), (1, "R", "b", 100.0, 2), (1, "R", "c", None, 3),
                                    (1, "S", "d", None, 4)],
                                   "pipeline_id long, region string, country string, gdp_usd_billion double, row_ordinal int")
    skip = {r.region: r.top5_avg for r in I.top_n_average(I.rank_region_members(joined)).collect()}
    fill = {r.region: r.top5_avg for r in I.top_n_average(I.rank_region_members(joined, zero_fill=True)).collect()}
    assert skip == {"R": 200.0, "S": None} and fill == {"R": 133.33, "S": 0.0}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_indicator_values_match_python(spark, request, data):
    d = request.getfixturevalue(data)
    rows = spark.read.parquet(f"{d}/web_responses.parquet").filter("status = 200").collect()
    labels = []
    for r in rows:
        if r.url.split("?")[0].endswith("/api/v1/countries"):
            try:
                labels.append((r.pipeline_id, r.requested_at, r.response_id, json.loads(r.body)["countries"]))
            except (ValueError, KeyError, TypeError):
                pass
    expected = []
    for r in rows:
        m = re.search(r"[?&]periods=([^&#]*)", r.url)
        if not (r.url.split("?")[0].endswith("/api/v1/NGDPD") and m and re.fullmatch(r"\d{4}", m.group(1))):
            continue
        try:
            values = json.loads(r.body)["values"]["NGDPD"]
        except (ValueError, KeyError, TypeError):
            continue
        import datetime as dt
        cands = [x for x in labels if x[0] == r.pipeline_id and x[1] <= r.requested_at + dt.timedelta(seconds=60)]
        if not cands:
            continue
        lab = max(cands, key=lambda x: (x[1], x[2]))[3]
        for code, years in values.items():
            if code in lab and lab[code].get("label") is not None:
                v = years.get(m.group(1))
                v = None if v is None else float(Decimal(repr(float(v))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                expected.append((r.response_id, code, lab[code]["label"], m.group(1), v))
    got = [(r.response_id, r.code, r.country, r.year, r.gdp_usd_billion) for r in I.indicator_api_values(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


class RegionLists(HTMLParser):
    """Heading texts and <p> texts of the rows of the first table inside the 'fancy' div."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.in_fancy, self.fancy_depth, self.in_table, self.table_done = False, 0, False, False
        self.rows, self.cur, self.mode = [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "div":
            if self.in_fancy:
                self.fancy_depth += 1
            elif "fancy" in (a.get("class") or "").split():
                self.in_fancy, self.fancy_depth = True, 1
        elif self.in_fancy and tag == "table" and not self.table_done:
            self.in_table = True
        elif self.in_table and tag == "tr":
            self.rows.append({"th": [], "p": []})
        elif self.in_table and self.rows and tag == "th":
            self.rows[-1]["th"].append([])
            self.mode = "th"
        elif self.in_table and self.rows and tag == "p":
            self.rows[-1]["p"].append([])
            self.mode = "p"

    def handle_endtag(self, tag):
        if tag in ("th", "p"):
            self.mode = None
        if self.in_table and tag == "table":
            self.in_table, self.table_done = False, True
        if tag == "div" and self.in_fancy:
            self.fancy_depth -= 1
            if self.fancy_depth == 0:
                self.in_fancy = False

    def handle_data(self, data):
        if self.in_table and self.rows and self.mode:
            self.rows[-1][self.mode][-1].append(data)

    def handle_entityref(self, name):
        self.handle_data({"nbsp": "\xa0", "amp": "&", "lt": "<", "gt": ">", "quot": '"'}.get(name, f"&{name};"))


def py_membership(body):
    p = RegionLists()
    p.feed(body)
    p.close()
    heads = [re.sub(r"[\r\n\xa0]", "", "".join(r["th"][0])) for r in p.rows if r["th"]]
    lists = []
    for r in p.rows:
        if not r["p"]:
            continue
        members = []
        for para in r["p"]:
            for line in "".join(para).split("\n"):
                t = line.replace("\r", "")
                t = re.sub(r"(?<=[A-Za-z])\xa0\xa0(?=[A-Za-z])", " ", t)
                t = re.sub(r"(?<=[A-Za-z])\.(?=[A-Za-z])", " ", t)
                t = t.replace("\xa0\xa0", "").replace("\xa0", " ").strip(WS)
                if t:
                    members.append(t)
        lists.append(members)
    out = {}
    for h, members in zip(heads, lists):
        out[h] = members
    return {(h, m) for h, ms in out.items() for m in ms}


def _current(spark, d):
    """Brute force: each pipeline's current snapshot and membership, from the stdlib parser."""
    rows = spark.read.parquet(f"{d}/web_responses.parquet").filter("status = 200").collect()
    gdp, regions = {}, {}
    for r in rows:
        path = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", r.url).split("?")[0].split("#")[0]
        if path.endswith("/wiki/Economies_by_nominal_GDP"):
            refined = []
            for k, vals in enumerate(py_gdp_rows(r.body), start=1):
                x = py_refine(vals[0], vals[1]) if k > 1 and vals[0] is not None else None
                if x:
                    refined.append((k, *x))
            if refined:
                gdp.setdefault(r.pipeline_id, []).append(((r.requested_at, r.response_id), refined))
        elif path.endswith("/regions/list.html"):
            members = py_membership(r.body)
            if members:
                regions.setdefault(r.pipeline_id, []).append(((r.requested_at, r.response_id), members))
    snaps = {pid: max(v)[1] for pid, v in gdp.items()}
    members = {pid: max(v)[1] for pid, v in regions.items()}
    return snaps, members


def _ranked(snaps, members, zero_fill=False):
    out = {}
    for pid, snap in snaps.items():
        by_region = {}
        for region, country in members.get(pid, ()):
            for k, name, value in snap:
                if name == country:
                    v = 0.0 if zero_fill and value is None else value
                    by_region.setdefault(region, []).append((v, name, k))
        for region, items in by_region.items():
            items.sort(key=lambda t: (t[0] is None, -(t[0] or 0), t[1], t[2]))
            out[(pid, region)] = items
    return out


def _avg(items):
    vals = [Decimal(repr(v)) for v, _, _ in items[:5] if v is not None]
    return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if vals else None


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_regional_reports_match_brute_force(spark, request, data):
    d = request.getfixturevalue(data)
    snaps, members = _current(spark, d)
    ranked = _ranked(snaps, members)
    expected = {key: _avg(items) for key, items in ranked.items()}
    got = {(r.pipeline_id, r.region): r.top5_avg for r in I.region_top5_average(spark, d).collect()}
    assert got == expected
    assert expected or data == "odd"
    filled = {key: _avg(items) for key, items in _ranked(snaps, members, zero_fill=True).items()}
    assert {(r.pipeline_id, r.region): r.top5_avg for r in I.region_top5_average_zero_fill(spark, d).collect()} == filled
    top = {(r.pipeline_id, r.region, r.rank): (r.country, r.gdp_usd_billion) for r in I.region_top5_members(spark, d).collect()}
    assert top == {(pid, region, i + 1): (name, v) for (pid, region), items in ranked.items()
                   for i, (v, name, _) in enumerate(items[:5])}
    lists = {(r.pipeline_id, r.region): ([(m.country, m.gdp_usd_billion) for m in r.members], r.member_count)
             for r in I.region_member_lists(spark, d).collect()}
    assert lists == {key: (sorted(((n, v) for v, n, _ in items), key=lambda x: (x[0], x[1] is not None, x[1] or 0)),
                           len(items)) for key, items in ranked.items()}
    over = {(r.pipeline_id, r.position): (r.country, r.gdp_usd_billion) for r in I.gdp_over_threshold(spark, d).collect()}
    want_over, counts = {}, {}
    for pid, snap in snaps.items():
        passed = sorted((t for t in snap if t[2] is not None and t[2] >= 100), key=lambda t: (-t[2], t[1], t[0]))
        for i, (_, name, v) in enumerate(passed, start=1):
            want_over[(pid, i)] = (name, v)
        counts[pid] = (len(passed), len(snap))
    assert over == want_over
    assert {r.pipeline_id: (r.economies, r.snapshot_rows) for r in I.gdp_count_over_threshold(spark, d).collect()} == counts
    from tessera.plans import history as H
    hist = spark.read.parquet(f"{d}/gdp_history.parquet").collect()
    known = {(h.pipeline_id, h.country) for h in hist}
    new = {(pid, name) for pid, snap in snaps.items() for _, name, _ in snap} - known
    keys = {(r.pipeline_id, r.country): r.is_new for r in H.gdp_history_register_keys(spark, d).collect()}
    assert keys == {**{k: False for k in known}, **{k: True for k in new}}




@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_status_report_matches_sql(spark, request, data):
    from oracle import assert_same_rows
    d = request.getfixturevalue(data)
    assert_same_rows(I.response_status(spark, d), d, I.RESPONSE_STATUS_SQL)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_archive_and_backfill_match_brute_force(spark, request, data):
    import datetime as dt
    from tessera.plans import history as H
    d = request.getfixturevalue(data)
    rows = spark.read.parquet(f"{d}/web_responses.parquet").filter("status = 200").collect()
    pages = {}
    for r in rows:
        if r.url.split("?")[0].endswith("/wiki/Economies_by_nominal_GDP"):
            refined = [py_refine(v[0], v[1]) for k, v in enumerate(py_gdp_rows(r.body), start=1) if k > 1 and v[0] is not None]
            refined = [x for x in refined if x]
            if refined:
                pages.setdefault(r.pipeline_id, []).append(((r.requested_at, r.response_id), refined))
    hist = [tuple(h) for h in spark.read.parquet(f"{d}/gdp_history.parquet").select(*H.HISTORY_COLUMNS).collect()]

    def period(t):
        return f"{t.year - 1}-2" if t.month <= 4 else f"{t.year}-1" if t.month <= 10 else f"{t.year}-2"

    outgoing = []
    for pid, v in pages.items():
        (t, _), snap = max(v)
        outgoing += [(pid, name, period(t), value, t) for name, value in snap]
    keys = {(o[0], o[1], o[2]) for o in outgoing}
    expected = [h for h in hist if (h[0], h[1], h[2]) not in keys] + outgoing
    got = [tuple(r) for r in H.gdp_history_archive(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    values = [r for r in I.indicator_value_rows(spark.read.parquet(f"{d}/web_responses.parquet")).collect() if r.year == "2023"]
    latest = {}
    for r in values:
        latest[r.pipeline_id] = max(latest.get(r.pipeline_id, (dt.datetime.min, -1)), (r.requested_at, r.response_id))
    best = {}
    for r in values:
        if (r.requested_at, r.response_id) == latest[r.pipeline_id] and r.gdp_usd_billion is not None:
            k = (r.pipeline_id, r.country)
            best[k] = max(best.get(k, r.gdp_usd_billion), r.gdp_usd_billion)
    known = {(h[0], h[1]) for h in hist}
    want = {(pid, c, "2023", best.get((pid, c))) for pid, c in known}
    assert {tuple(r) for r in H.gdp_history_backfill_year(spark, d).collect()} == want
