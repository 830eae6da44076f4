"""Operators that change or judge single texts, each against a plain version of the same rule."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import language_id, line_quality, near_dedup, passage_dedup, pii


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def without_repeats(docs):
    seen, out = set(), []
    for doc_id, text in sorted(docs):
        raw = text.encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        out.append((doc_id, kept, len(raw), sum(gone), len(re.findall(b"\1+", gone))))
    return out


def test_passages_match_brute_force(many_docs):
    got = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in passage_dedup.remove_repeated_passages(many_docs).collect())
    assert got == without_repeats(texts_of(many_docs))


def test_passages_keep_rows_and_columns(odd_docs, no_docs):
    left = passage_dedup.drop_repeated_passages(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    assert left.where("doc_id = 5").first().text == "" and left.where("doc_id = 0").first().text is None
    assert passage_dedup.drop_repeated_passages(no_docs).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_in(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            valid = {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_matches_patterns(spark, odd_docs):
    # Made-up fragments that meet in every order, so that matches touch and fail next to each other.
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", "5", ".", "4111 1111-1111 1111", " ", "-", "+1 (555) 555-5555", "é", "@", "ü.", "256.1.1.1"]
    draw = np.random.default_rng(1)
    rows = [(k, "".join(draw.choice(parts, draw.integers(0, 40)))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = pii.find_personal_data(docs).collect()
    assert all([tuple(s) for s in r.base] == spans_in(r.text) for r in found)


def test_masking(odd_docs, no_docs):
    masked = pii.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    assert masked.where("doc_id = 13").first().text == "write to <email> or <phone> from <ip>"
    assert masked.where("found = 'f'").count() == odd_docs.count() - 1
    assert pii.mask_personal_data(no_docs).count() == 0


def test_short_and_digitless_secrets_are_masked(spark, mid_dir):
    # Made-up passwords and keys.
    texts = ["password: abc123", "log in with password: hunter today", "api_key = 'tulip'", "width=30, page 12, part v2: done"]
    made = spark.createDataFrame([(-k, t) for k, t in enumerate(texts, 1)], "doc_id long, text string")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").unionByName(made)
    masked = [r.text for r in pii.mask_personal_data(docs).where("doc_id < 0").orderBy(F.desc("doc_id")).collect()]
    assert masked == ["password: <secret>", "log in with password: <secret> today", "api_key = '<secret>'", texts[3]]


def test_line_counts_match_plain_counts(odd_docs, many_docs):
    docs = odd_docs.select("doc_id", "text").unionByName(many_docs)
    want = []
    for doc_id, text in texts_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)))
    got = [tuple(r)[1:6] for r in line_quality.judge_documents(docs, None).collect()]
    assert sorted(got) == sorted(want)


def test_line_field_tells_marks_from_prose():
    prose, marks = "some words in a row here.", "A | B | C ### $$$ 12 | 7"
    parsed = lambda lines: line_quality.line_features(*line_quality._parsed("\n".join(lines))[:2], [x.encode() for x in lines])[0]
    field = line_quality.fit_field([(parsed([prose] * 5), 1), (parsed([marks] * 5), 0)] * 10)
    assert field.label(parsed([prose] * 6 + [marks] * 6)).tolist() == [True] * 6 + [False] * 6
    assert line_quality.fit_field([(parsed([prose]), 1)]) is None


def test_languages_on_held_out_texts(spark, mid_dir):
    report = language_id.language_report(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = report.where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)


def test_languages_without_letters_or_labels(odd_docs, no_docs):
    model = language_id.fit_language_model(odd_docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(odd_docs, model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[4][0] == "xx"
    assert language_id.keep_known_languages(no_docs).count() == 0


def test_unlabelled_texts_stay(odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_known_languages(unlabelled)
    assert kept.columns == odd_docs.columns and kept.where("lang is not null").count() == 0
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in odd_docs.collect() if r.text and r.text.strip())


def bag(text):
    words = text.split()
    n = min(5, len(words))
    return collections.Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else collections.Counter()


def test_near_duplicates_miss_no_link(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    class_of = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    bags = [(i, bag(t)) for i, t in texts_of(docs)]
    for k, (a, x) in enumerate(bags):
        for b, y in bags[:k]:
            common = sum((x & y).values())
            alike = common / max(sum(x.values()) + sum(y.values()) - common, 1)
            assert alike < 0.8 or class_of[a] == class_of[b]


def test_near_duplicates_by_exact_similarity(spark):
    # Runs in common: 80 of 100 in the first half of the pairs, 76 of 100 in the second.
    words = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    rows = []
    for k in range(240):
        common = 80 if k < 120 else 76
        start = words(f"p{k}", common + 4)
        rows += [(2 * k, start + " " + words(f"a{k}", (100 - common) // 2)), (2 * k + 1, start + " " + words(f"b{k}", (100 - common) // 2))]
    class_of = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [class_of[2 * k] == class_of[2 * k + 1] for k in range(240)] == [True] * 120 + [False] * 120


def test_near_duplicates_odd_rows(odd_docs, no_docs):
    kept = near_dedup.drop_near_duplicates(odd_docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == odd_docs.columns and {0, 3, 4, 8, None} <= ids and not {1, 5, 9} & ids
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_unrelated_texts_with_one_id_stay(spark):
    texts = ["red boats lie in the old harbour today", "nine owls sat on a cold grey roof", "we baked bread with rye and dark malt"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[2])]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, (None, 7, 7)))


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(0)
    runs = draw.integers(0, 1 << 63, 600).astype(np.uint64)
    a, b = near_dedup.dart_sketch(runs[:500]), near_dedup.dart_sketch(runs[100:])
    assert (a == b).mean() == pytest.approx(400 / 600, abs=0.12)
    assert hashlib.sha256(a.tobytes()).digest() == hashlib.sha256(near_dedup.dart_sketch(runs[:500][::-1]).tobytes()).digest()
