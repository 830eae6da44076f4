"""Name clusters against a brute-force union-find over all pairs of spellings."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from tallyline.plans.name_clusters import name_variant_clusters


def _fold(s):
    d = unicodedata.normalize("NFD", s)
    d = "".join(c for c in d if not unicodedata.combining(c))
    return unicodedata.normalize("NFC", d.strip().upper())


def _one_edit(a, b):
    if a == b:
        return False
    la, lb = len(a), len(b)
    if la == lb:
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(la - lb) != 1:
        return False
    if la > lb:
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(spellings):
    folded = {s: _fold(s) for s in spellings}
    forms = sorted(set(folded.values()))
    parent = {f: f for f in forms}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(forms):
        for b in forms[i + 1:]:
            if len(a) >= 5 and len(b) >= 5 and _one_edit(a, b):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for f in forms:
        comp.setdefault(find(f), []).append(f)
    label = {f: min(members, key=lambda x: x.encode()) for members in comp.values() for f in members}
    size = {}
    for s in spellings:
        size[label[folded[s]]] = size.get(label[folded[s]], 0) + 1
    return sorted((s, folded[s], label[folded[s]], size[label[folded[s]]]) for s in spellings)


def test_clusters_follow_long_chains(spark):
    # Made-up spellings: a chain of single edits, a folded pair and a short name.
    rows = [("ABCDE",), ("ABCDF",), ("ABCGF",), ("ABHGF",), ("AIHGF",), ("abcde ",),
            ("Zoe",), ("ZOË",), ("XAVIER",), ("XAVIERA",), ("  ",), (None,)]
    df = spark.createDataFrame(rows, "first_name string")
    import tempfile
    d = tempfile.mkdtemp(prefix="clusters-")
    df.write.parquet(f"{d}/name_counts.parquet")
    got = sorted(tuple(r) for r in name_variant_clusters(spark, d).collect())
    spellings = [r[0] for r in rows if r[0] is not None and r[0].strip()]
    assert got == _brute_force(spellings)
    chain = {r[0]: r[2] for r in got}
    assert chain["ABCDE"] == chain["AIHGF"] == "ABCDE"


@pytest.mark.parametrize("which", ["small_dir"])
def test_clusters_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    spellings = [
        r[0]
        for r in con.execute(
            f"SELECT DISTINCT first_name FROM read_parquet('{tables_dir}/name_counts.parquet') "
            r"WHERE first_name IS NOT NULL AND NOT regexp_full_match(first_name, '\s*')"
        ).fetchall()
    ]
    got = sorted(tuple(r) for r in name_variant_clusters(spark, tables_dir).collect())
    assert got == _brute_force(spellings)
