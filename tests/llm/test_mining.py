"""Phrases, spellings and the web archive, each against a plain version of the same rule."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from tallyline.llm import collocations, spelling, web_archive


def plain_collocations(rows, least, most):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                for at in range(len(words) - k + 1):
                    counts[lang][tuple(words[at:at + k])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [q for q in f if len(q) > len(phrase) and f[q] >= least and f[q] >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if not longer:
                cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least", [3, 9])
def test_collocations_match_plain_counting(spark, odd_docs, least):
    draw = random.Random(5)
    words = ["the", "The", "of", "a", "New", "york", "City", "é", "x y", "hall", "#1"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "  "]) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    rows = [(t, draw.choice(["en", "en", "fr", None])) for t in texts] + [(r.text, r.lang) for r in odd_docs.select("text", "lang").collect()]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n long").repartition(5)
    assert sorted(map(tuple, collocations.mine_collocations(docs, least, 40).collect())) == plain_collocations(rows, least, 40)


def test_large_scores_are_exact(spark):
    big = 4_000_000_000_000_007
    phrases = spark.createDataFrame([("en", "", 0, big * 2), ("en", "a", 1, big), ("en", "b", 1, big - 2), ("en", "a b", 2, big - 9)], "lang string, phrase string, n_words int, n long")
    assert collocations.score_phrases(phrases).first().score == 1000 * (big - 9) * big * 2 // (big * (big - 2))


def test_no_collocations_without_documents(no_docs):
    assert collocations.mine_collocations(no_docs).count() == 0


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_spellings(texts):
    n = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]", lambda m: m[0].lower(), w)] if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [3, 4096])
def test_near_words_match_comparing_all(spark, block):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(900)}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = sorted(map(tuple, spelling.find_near_words(table, block).select("word", "near").collect()))
    assert got == sorted((a, b) for a in words for b in words if one_letter_apart(a, b))


def test_spellings_match_plain_rule(spark, odd_docs):
    draw = random.Random(8)
    chain = ["colouring"] * 700 + ["coloring"] * 130 + ["colring"] * 25 + ["colrin"] * 5 + ["Straße", "straßen"] * 6 + ["élèves"] * 9 + ["eleves"] * 5
    draw.shuffle(chain)
    texts = [draw.choice([" ", "-", "1", "\n"]).join(chain[k:k + 40]) for k in range(0, len(chain), 40)]
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    docs = docs.select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    got = sorted(map(tuple, spelling.group_spellings(docs).collect()), key=str)
    assert got == plain_spellings([r.text for r in docs.collect()])
    assert ("colrin", "colring", "colouring", 5, 1, 25) in got


def test_no_spellings_without_documents(no_docs):
    assert spelling.group_spellings(no_docs).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    """Pages with shared, short, missing and damaging contents.  All are made up for the test."""
    long, tricky = "é" * 600, "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 40
    rows = [(k, f"http://a.example/{k}", long) for k in range(2500)] + [
        (9001, None, tricky), (9002, "http://b.example/x y\r\nWARC-Type: z", tricky), (9003, "u", "short"), (9004, "u", "short"), (9005, "u", None), (9006, "u", ""),
        (None, "u", long), (None, "u", "n" * 1000), (9007, "u", "r" * 1000), (9007, "u", "r" * 1000),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(4)


def test_archive_describes_every_page(spark, pages, tmp_path):
    web_archive.write_archive(pages, f"{tmp_path}/a")
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    newest = {}
    for page_id, raw in rows:
        newest[raw] = max(newest.get(raw) or -1, -1 if page_id is None else page_id)
    want = []
    for page_id, raw in rows:
        owner = newest[raw] if newest[raw] >= 0 else None
        again = len(raw) >= 1000 and page_id != owner
        want.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", owner if again else None))
    assert sorted(map(tuple, web_archive.describe_archive(spark, f"{tmp_path}/a").collect()), key=str) == sorted(want, key=str)
    stored = spark.read.parquet(f"{tmp_path}/a/contents")
    assert stored.count() == len({raw for _, raw in rows})


def test_exported_files_are_valid_warc(spark, pages, tmp_path):
    web_archive.write_archive(pages, f"{tmp_path}/b")
    web_archive.export_warc(spark, f"{tmp_path}/b", f"{tmp_path}/warc")
    found = collections.Counter()
    for path in tmp_path.glob("warc/part-*"):
        data = path.read_bytes()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            fields = web_archive.header_fields(head + b"\r\n\r\n")
            size = int(fields["Content-Length"])
            block, data = rest[:size], rest[size:]
            assert head.startswith(b"WARC/1.1\r\n") and data.startswith(b"\r\n\r\n")
            data = data[4:]
            content = block.split(b"\r\n\r\n", 1)[1]
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(content).hexdigest()
            else:
                assert content == b""
            found[fields["WARC-Type"]] += 1
    assert found == {"response": 9, "revisit": 2501}


def test_damaged_content_is_noticed(spark, tmp_path):
    # A content that was changed after its digest was taken, made up for the test.
    docs = spark.createDataFrame([(1, "u", "good")], "page_id long, url string, html string")
    web_archive.write_archive(docs, f"{tmp_path}/c")
    contents = spark.read.parquet(f"{tmp_path}/c/contents").selectExpr("digest", "cast('bad' as binary) content", "n_records").toPandas()
    records = spark.read.parquet(f"{tmp_path}/c/records")
    records.write.parquet(f"{tmp_path}/d/records")
    spark.createDataFrame(contents, "digest binary, content binary, n_records long").write.parquet(f"{tmp_path}/d/contents")
    with pytest.raises(Exception, match="does not match its digest"):
        web_archive.read_archive(spark, f"{tmp_path}/d").collect()


def test_empty_archive(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/e")
    assert web_archive.describe_archive(spark, f"{tmp_path}/e").count() == 0
