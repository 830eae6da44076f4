"""Landed extracts and comparisons of jurisdictions, each against a plain-Python version of the same rule."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import random
import re

import numpy as np
import pytest

from conftest import rows_of
from tallyline.functions.folding import fold_value
from tallyline.operators.nearest import nearest_rows
from tallyline.plans import catalog, comparisons, extracts, incidents, landing, names
from tallyline.sources.tables import read_table

WIDTH = {"names": 4, "products": 6, "incidents": 9}


def split_line(line, sep=","):
    """Fields of a line read character by character: quotes count only if they enclose a whole field."""
    fields, at = [], 0
    while True:
        end = None
        if line[at:at + 1] == '"':
            close = at + 1
            while (close := line.find('"', close)) >= 0:
                if line[close + 1:close + 2] == '"':
                    close += 2
                    continue
                end = close + 1 if line[close + 1:close + 2] in (sep, "") else None
                break
        if end is None:
            end = line.find(sep, at)
            end = len(line) if end < 0 else end
            fields.append(line[at:end])
        else:
            fields.append(line[at + 1:end - 1].replace('""', '"'))
        if end >= len(line):
            return fields
        at = end + 1


def extract_lines(spark, tables_dir):
    for r in read_table(spark, tables_dir, "landed_lines").collect():
        kind = r.path.rsplit("/", 1)[-1].split("_")[0]
        if kind in WIDTH and "_" in r.path.rsplit("/", 1)[-1]:
            text = r.line.removesuffix("\r")
            data = r.line_number > 1 and text != ""
            yield r, kind, data, split_line(text) if data else None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_extracts_are_loaded_rejected_and_accounted_for(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    out = f"{tmp_path}/out"
    for _ in range(2):  # A rerun replaces the output.
        account = extracts.load_landed_extracts(spark, tables_dir, out)
    want, loaded, rejects = collections.defaultdict(lambda: [0, 0, 0]), collections.defaultdict(list), []
    for r, kind, data, fields in extract_lines(spark, tables_dir):
        n = want[r.path, r.path.split("/")[1], kind]
        if data:
            good = len(fields) == WIDTH[kind]
            n[0], n[1], n[2] = n[0] + 1, n[1] + good, n[2] + (not good)
            loaded[kind].append((r.path, r.line_number, *fields)) if good else rejects.append((r.path, r.line_number, r.line))
    assert sorted(map(tuple, account.collect())) == sorted((*k, *n) for k, n in want.items())
    for kind in WIDTH:
        assert sorted(map(tuple, spark.read.parquet(f"{out}/{kind}").collect())) == sorted(loaded[kind])
    assert rejects and sorted(map(tuple, spark.read.parquet(f"{out}/rejects").collect())) == sorted(rejects)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_from_landed_files(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    n, births, against = collections.Counter(), collections.Counter(), collections.Counter()
    for _, kind, data, f in extract_lines(spark, tables_dir):
        if not data or len(f) != WIDTH[kind]:
            continue
        if kind == "names":
            n["names", f[3]] += f[2] == "HISPANIC"
            births[f[0]] += f[2] == "WHITE NON HISPANIC"
        elif kind == "products":
            n["classes", f[5]] += f[3] == "Live animals"
        elif re.fullmatch("[+-]?[0-9]+", f[8], re.ASCII) and 0 < int(f[8]) < 2**31:
            against[f[1]] += int(f[8])
    want = [(*k, str(v)) for k, v in n.items() if v]
    births = {y: v for y, v in births.items() if v}
    want += [("incidents", y, f"{against.get(y, 'null')} {'WHITE NON HISPANIC' if y in births else 'null'}") for y in {*births, *against}]
    assert sorted(map(tuple, extracts.landed_file_reports(spark, tables_dir).collect())) == sorted(want)
    extracts.write_landed_file_reports(spark, tables_dir, f"{tmp_path}/r")
    lines = [line for path in sorted(glob.glob(f"{tmp_path}/r/names/part-*")) for line in open(path, encoding="utf-8", newline="\n").read().split("\n") if line]
    assert lines == [f"{k}\t{v}" for r, k, v in sorted(want, key=lambda x: x[1].encode()) if r == "names"]
    with pytest.raises(Exception, match="(?i)exists"):
        extracts.write_landed_file_reports(spark, tables_dir, f"{tmp_path}/r")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_file_rejects_list_first_and_resent_files(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want_series, want_indicators = [], []
    for source in ("source_lines", "landed_lines"):
        for r in read_table(spark, tables_dir, source).collect():
            name, text = "/" + r.path.rsplit("/", 1)[-1], r.line.removesuffix("\r")
            if r.line_number > 1 and r.line and name in ("/violent_crimes.csv", "/non_violent_crimes.csv", "/poverty.csv") and r.line.count(",") > 2:
                want_series.append((source, r.path, r.line_number, r.line.count(",") + 1, r.line))
            if r.line_number > 1 and text and name in ("/indicators.csv", "/indicators_semicolon.csv"):
                n = len(split_line(text, ";" if "semi" in name else ","))
                if n != 8:
                    want_indicators.append((source, r.path, r.line_number, n, r.line))
    assert sorted(map(tuple, landing.series_file_rejects(spark, tables_dir).collect())) == sorted(want_series)
    assert sorted(map(tuple, landing.indicator_file_rejects(spark, tables_dir).collect())) == sorted(want_indicators)


def number(text):
    return float(text.rstrip("%")) if text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?%?", text, re.ASCII) else None


def strict_years(spark, tables_dir):
    """Numbers of the keys that the strict join keeps, whatever the non-violent series has."""
    rows = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in read_table(spark, tables_dir, "yearly_series").collect():
        rows[r.area, r.year][r.series].append(r.value)
    for r in read_table(spark, tables_dir, "indicators").collect():
        if "Calendar" in r.period and "Fiscal" not in r.period and "-" in r.period:
            rows[r.area, r.period.split("-")[1]]["u"].append(r)
    return {k: {s: v[0] for s, v in sides.items() if len(v) == 1} for k, sides in rows.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_regression_equals_plain_solver(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    areas = collections.defaultdict(list)
    for (area, _), side in strict_years(spark, tables_dir).items():
        row = [number(side.get("Violent crimes")), number(side.get("Poverty")), number(side["u"].unemployment_rate) if "u" in side else None]
        if None not in row:
            areas[area].append(row)
    areas = {a: rows for a, rows in areas.items() if len(rows) > 1}
    data = np.array([row for rows in areas.values() for row in rows])
    levels = np.repeat(np.eye(len(areas)), [len(rows) for rows in areas.values()], axis=0)
    design = np.hstack([data[:, 1:], levels])
    found, *_ = np.linalg.lstsq(design, data[:, 0], rcond=None)
    free = len(data) - design.shape[1]
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * ((data[:, 0] - design @ found) ** 2).sum() / free)
    got = {r.term: r for r in comparisons.crime_drivers_regression(spark, tables_dir).collect()}
    for k, term in enumerate(("poverty", "unemployment")):
        assert (got[term].n_rows, got[term].n_areas) == (len(data), len(areas))
        assert got[term].coefficient == pytest.approx(found[k], rel=1e-7)
        assert got[term].std_error == pytest.approx(errors[k], rel=1e-7)


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        schema = read_table.__globals__["schemas"].TABLES[name]
        spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def made_up_years(shift=0.0, together=False):
    """Three areas over five years with invented rates."""
    draw = random.Random(4)
    rates, calendar = [], []
    for area in "ABC":
        for year in range(2010, 2015):
            poverty = draw.randint(80, 200) / 10
            other = 2 * poverty if together else draw.randint(30, 90) / 10
            violent = 3 + 0.5 * poverty + (shift if area == "B" else 0)
            rates += [{"area": area, "year": str(year), "series": "Violent crimes", "value": f"{violent:.2f}"}, {"area": area, "year": str(year), "series": "Poverty", "value": f"{poverty}%"}]
            calendar.append({"area": area, "period": f"Calendar Year-{year}", "unemployment_rate": f"{other:.1f}%"})
    return {"yearly_series": rates, "indicators": calendar}


def test_regression_ignores_levels_and_admits_ambiguity(spark, tmp_path):
    write_tables(spark, f"{tmp_path}/a", **made_up_years())
    write_tables(spark, f"{tmp_path}/b", **made_up_years(shift=25.0))
    write_tables(spark, f"{tmp_path}/c", **made_up_years(together=True))
    write_tables(spark, f"{tmp_path}/d", yearly_series=[], indicators=[])
    plain, shifted = (rows_of(comparisons.crime_drivers_regression(spark, f"{tmp_path}/{d}")) for d in "ab")
    assert plain == shifted and plain[0][1] == pytest.approx(0.5, abs=1e-3)
    assert rows_of(comparisons.crime_drivers_regression(spark, f"{tmp_path}/c")) == [("poverty", None, None, 15, 3), ("unemployment", None, None, 15, 3)]
    assert rows_of(comparisons.crime_drivers_regression(spark, f"{tmp_path}/d")) == [("poverty", None, None, 0, 0), ("unemployment", None, None, 0, 0)]
    assert comparisons.similar_jurisdictions(spark, f"{tmp_path}/d").count() == 0


def plain_neighbours(points, k):
    deviation = [np.std([p[d] for p in points.values()]) for d in range(4)]
    out = []
    for a, p in points.items():
        near = sorted((round(math.sqrt(sum(((x - y) / s) ** 2 for x, y, s in zip(p, q, deviation) if s)), 9), b) for b, q in points.items() if b != a)
        out += [(a, rank, b, d) for rank, (d, b) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_similar_places_equal_comparing_all(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    points = {}
    for (area, year), side in strict_years(spark, tables_dir).items():
        if year == "2012" and "u" in side and number(side.get("Poverty")) is not None:
            u = side["u"]
            if None not in (u.population, u.income, u.unemployment_rate) and "" not in (u.population, u.income, u.unemployment_rate):
                points[area] = (number(side["Poverty"]), float(u.population.replace(",", "")), float(u.income.replace(",", "").strip(" $")), number(u.unemployment_rate))
    got = [(a, r, b, round(d, 9)) for a, r, b, d in comparisons.similar_jurisdictions(spark, tables_dir).collect()]
    assert sorted(got) == plain_neighbours(points, 10)


def test_similar_places_with_clusters_copies_and_a_constant(spark, tmp_path):
    draw = random.Random(9)
    points = {}
    for n in range(400):
        # Tight clusters, some equal places and a few far away; all made up.
        centre = draw.choice([100, 100, 5000, 900_000])
        points[f"P{n:03}"] = (draw.choice([5.0, 5.1, 30.0]), float(centre + draw.randint(0, 3)), float(draw.choice([100, 101, 60_000])), 4.0)
    series_rows = [{"area": a, "year": "2012", "series": "Poverty", "value": f"{p[0]}%"} for a, p in points.items()]
    calendar = [{"area": a, "period": "Calendar Year-2012", "population": f"{int(p[1])}", "income": f"${int(p[2])}", "unemployment_rate": "4.0%"} for a, p in points.items()]
    write_tables(spark, tmp_path, yearly_series=series_rows, indicators=calendar)
    got = [(a, r, b, round(d, 9)) for a, r, b, d in comparisons.similar_jurisdictions(spark, str(tmp_path), k=7).collect()]
    assert sorted(got) == plain_neighbours(points, 7)


def test_neighbours_are_exact_over_many_blocks(spark):
    draw = random.Random(3)
    # Made-up places: many small ones on a coarse grid, some equal, and a few very large ones.
    points = {f"P{n:04}": (float(draw.randint(0, 9)), float(int(draw.paretovariate(0.7))), draw.random() * draw.choice([0.01, 1, 50]), 4.0) for n in range(1500)}
    df = spark.createDataFrame([(a, *p) for a, p in points.items()], "area string, a double, b double, c double, d double")
    deviation = [float(np.std([p[i] for p in points.values()])) or math.inf for i in range(4)]
    got = nearest_rows(df, "area", dict(zip("abcd", deviation)), 5, points_per_block=100)
    assert sorted((a, r, b, round(d, 9)) for a, r, b, d in got.collect()) == plain_neighbours(points, 5)


@pytest.mark.parametrize("which,last_year", [("small_dir", 2017), ("odd_dir", 2017), ("mid_dir", 2014)])
def test_projected_totals_equal_plain_loop(spark, request, which, last_year):
    tables_dir = request.getfixturevalue(which)
    total = collections.defaultdict(int)
    years = set()
    for r in set(map(tuple, read_table(spark, tables_dir, "incident_counts").collect())):
        year, text, reported = r[1], r[6], r[11]
        if re.fullmatch("[0-9]{4}", year, re.ASCII) and int(year) <= last_year and reported.year <= last_year:
            years.add(int(year))
            if text and re.fullmatch("[+-]?[0-9]+", text, re.ASCII) and -(2**31) <= int(text) < 2**31:
                total[int(year), reported.year] += int(text)
    known = lambda y, d: sum(v for (a, b), v in total.items() if a == y and b <= y + d)
    want = []
    for y in years:
        value = known(y, last_year - y)
        for d in range(last_year - y, last_year - min(years)):
            older = [z for z in years if last_year - z > d]
            before = sum(known(z, d) for z in older)
            value *= sum(known(z, d + 1) for z in older) / before if before else 1
        want.append((y, last_year - y, known(y, last_year - y), value))
    got = sorted(map(tuple, incidents.project_incident_totals(spark, tables_dir, last_year).collect()))
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in sorted(want)])
    assert got[0][3] == got[0][2]


def favourite(counter):
    return min(counter, key=lambda c: (-counter[c], c.encode()), default=None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_product_tree_equals_plain_counting(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = {r.commodity_code: (*r[:6], 1) for r in read_table(spark, tables_dir, "catalog_entries").collect()}
    rows = list(rows.values()) + [(*f, 0) for _, kind, data, f in extract_lines(spark, tables_dir) if data and kind == "products" and len(f) == 6]
    labels, parents, n = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.defaultdict(lambda: [0, 0])
    for *codes, listed in rows:
        for k, level in enumerate(("segment", "family", "class")):
            code, label = codes[2 * k], re.sub(r"^\s+|\s+$", "", codes[2 * k + 1] or "", flags=re.ASCII)
            if code:
                n[level, code][0] += 1
                n[level, code][1] += listed
                labels[level, code][label] += bool(label)
                parents[level, code][codes[2 * k - 2] if k else ""] += bool(k and codes[2 * k - 2])
    want = []
    for key, counts in n.items():
        found, above = +labels[key], +parents[key]
        want.append((*key, favourite(above), favourite(found), len(found), *counts))
    assert sorted(map(tuple, catalog.catalog_tree(spark, tables_dir).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinctive_names_equal_plain_scores(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    here = collections.Counter()
    for r in names.latest_name_counts(spark, tables_dir).collect():
        if fold_value(r.first_name):
            here[r.area, fold_value(r.first_name)] += r.births
    in_area, of_name = collections.Counter(), collections.Counter()
    for (area, name), n in here.items():
        in_area[area] += n
        of_name[name] += n
    found = collections.defaultdict(list)
    for (area, name), n in here.items():
        due = in_area[area] * of_name[name] / in_area.total()
        if n > due:
            rest = of_name[name] - n
            score = 2 * (n * math.log(n / due) + (rest * math.log(rest / (of_name[name] - due)) if rest else 0))
            found[area].append((-round(score, 6), name.encode(), n, round(due, 6)))
    want = [(area, rank, name.decode(), n, due, -score) for area, rows in found.items() for rank, (score, name, n, due) in enumerate(sorted(rows)[:10], 1)]
    got = [(r.area, r.rank, r.name, r.births, round(r.expected, 6), round(r.score, 6)) for r in names.distinctive_names_by_area(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_missing_reports_equal_plain_estimates(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    values = collections.defaultdict(collections.Counter)
    for r in set(map(tuple, read_table(spark, tables_dir, "incident_counts").collect())):
        area, year, agency, kind, quarter, _, total, *_ = r
        if re.fullmatch("[0-9]{4}", year, re.ASCII) and quarter in ("Q1", "Q2", "Q3", "Q4") and re.fullmatch("[+-]?[0-9]+", total or "", re.ASCII) and -(2**31) <= int(total) < 2**31:
            values[area, agency, kind][int(year) * 4 + int(quarter[1]) - 1] += int(total)
    mean = {a: v.total() / len(v) for a, v in values.items()}
    want = collections.defaultdict(lambda: [0, 0.0, 0, 0])
    for (area, agency, kind), v in values.items():
        for at in range(min(v), max(v) + 1):
            row = want[area, at // 4]
            if at in v:
                row[0], row[2] = row[0] + v[at], row[2] + 1
                continue
            like = [a for a in values if a[2] == kind and at in values[a]]
            due = sum(mean[a] for a in like)
            row[1], row[3] = row[1] + mean[area, agency, kind] * (sum(values[a][at] for a in like) / due if due else 1), row[3] + 1
    got = sorted(map(tuple, incidents.estimate_missing_reports(spark, tables_dir).collect()))
    want = sorted((*k, *row) for k, row in want.items())
    assert [(*g[:3], *g[4:]) for g in got] == [(*w[:3], *w[4:]) for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
