"""Operators that encode, store, pack, shard and fingerprint documents."""

from __future__ import annotations

import collections
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from tallyline.llm import fingerprints, packing, pieces, sharding, token_store, tokens, topics
from tallyline.llm.common import default_tokenizer
from tallyline.llm.tokens import WordEncoder


def encoded(docs):
    encode = WordEncoder(default_tokenizer())._direct
    return sorted(((r.doc_id is not None, r.doc_id, r.text or ""), (encode(r.text) if r.text else b"") + b"\2\0\0\0") for r in docs.collect())


def test_word_lookup_equals_whole_text():
    e = WordEncoder(default_tokenizer())
    for text in ["a\tb c ́x İstanbul ΣΑΣ <|endoftext|>x don't\r\n\x1c z　k ﬁ ẞ ÿ. Ÿ", "x'll I'm 's t, Don.", "a" * 100 + " b"]:
        assert e.encode(text) == e._direct(text)


def test_batches_look_at_each_distinct_word_once():
    e = WordEncoder(default_tokenizer())
    texts = [None, "", " \v", "Sea, sea; SEA!\fsea", "42 don't ÉTÉ\x85été --", "<|endoftext|> e\u0301te\u0301"] * 50
    want = [(e._direct(t) if t else b"") + b"\2\0\0\0" for t in texts]
    asked = collections.Counter()
    for name in ("_single", "_direct"):
        setattr(e, name, lambda run, ask=getattr(e, name): asked.update([run]) or ask(run))
    ids, ends = e.encode_all(pa.array(texts))
    assert ids.tobytes() == b"".join(want) and ends.tolist() == np.cumsum([len(w) // 4 for w in want]).tolist()
    assert asked["sea"] == 1 and max(asked.values()) == 1
    assert e.encode_all(pa.array(texts[3:4]))[0].tobytes() == want[3] and asked["sea"] == 1


def test_large_batches_are_encoded_in_slices(monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 20)
    texts = [None, "a few words", "", "more than one slice of text in a single row", None, "the", "end"]
    batches = [pa.record_batch({"doc_id": [*range(6), None], "text": texts}), pa.record_batch({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})]
    e = WordEncoder(default_tokenizer())
    got = [(doc_id, ids.tobytes()) for doc_id, ids in tokens.encoded_documents(batches, default_tokenizer())]
    assert got == [(k, (e._direct(t) if t else b"") + b"\2\0\0\0") for k, t in zip([*range(6), None], texts)]


def test_encoding_takes_little_more_memory_than_the_ids():
    e = WordEncoder(default_tokenizer())
    texts = pa.array(["zqxjkvwpzqxjkvwpzqxjkvwpzqxjkvwpzqxjkvwp " * 2000] * 50)
    tracemalloc.start()
    try:
        ids, ends = e.encode_all(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ends) == 50 and len(ids) > 1_000_000
    assert peak < 3.5 * ids.nbytes


def test_grammar_round_trip():
    draw = np.random.default_rng(2)
    ids = np.concatenate([draw.integers(0, 50, 20000), np.zeros(999, int), np.tile([7, 8, 9], 500)]).astype("<u4")
    grammar = token_store.compress(ids)
    assert len(grammar.symbols) < len(ids) and (token_store.expand(grammar) == ids).all()
    assert (token_store.expand(grammar, 19000, 21500) == ids[19000:21500]).all()
    assert len(token_store.expand(token_store.compress(ids[:0]))) == 0


def test_token_store_reads_back(spark, tmp_path, odd_docs):
    token_store.write_token_blocks(odd_docs, str(tmp_path / "blocks"), default_tokenizer(), block_ids=500)
    got = sorted(tuple(r)[1:] for r in token_store.read_token_documents(spark, str(tmp_path / "blocks")).collect())
    at, want = 0, []
    for _, ids in sorted(encoded(odd_docs), key=lambda x: (x[0][0], x[0][1] or 0, x[0][2])):
        want.append((at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert got == want


def test_packing_places_each_id_once(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, default_tokenizer(), window=256).collect()
    windows = collections.defaultdict(list)
    texts = collections.defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, bytes(r.ids)))
    for parts in windows.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0)
    want = collections.defaultdict(int)
    for (_, doc_id, _), ids in encoded(odd_docs):
        want[doc_id] += len(ids)
    assert {k: sum(len(i) for _, i in v) for k, v in texts.items()} == want
    assert b"".join(i for _, i in sorted(texts[10])) == next(ids for (_, doc_id, _), ids in encoded(odd_docs) if doc_id == 10)
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0


def test_chunks_score_like_whole_texts():
    v = pieces.vocabulary(pieces.default_pieces())
    draw = random.Random(5)
    score = lambda ids: sum(v.score.get(v.text[i], 0) for i in np.frombuffer(ids, "<u4"))
    for size in (17, 40):
        for _ in range(60):
            text = pieces.marked("".join(draw.choice(["the", " ", "ing", "é", "\n", "日本", "tion", "  ", "zq", ".", ",", "...", "(", "'s", "#"]) for _ in range(40)))
            chunks = [(text[i:i + size], text[i + size:i + size + v.longest - 1]) for i in range(0, len(text), size)]
            parts = [(*v.parts(text), ahead) for text, ahead in chunks]
            states = pieces.best_states([v.transfer(first, inner, last, ahead) for first, inner, _, last, ahead in parts])
            ids = b"".join(v.between(first, middle, last, ahead, a, b) for (first, _, middle, last, ahead), a, b in zip(parts, states, states[1:]))
            whole = b"".join(v.of_word(w)[1] for w in v.word.findall(text))
            assert v.decode(ids) == v.decode(whole) == text.replace(pieces.SPACE, " ")[1:]
            assert abs(score(ids) - score(whole)) < 1e-6


def test_segmentation_has_the_best_score():
    v = pieces.vocabulary(pieces.default_pieces())
    draw = random.Random(6)
    for _ in range(200):
        text = pieces.marked("".join(draw.choice(["the", " ", "ing", "é", "\n", "x", "--", ".", "(", "'s", "12"]) for _ in range(6)))[:16]
        best = [0.0] + [-1e30] * len(text)
        for end in range(1, len(text) + 1):
            # A character outside the vocabulary costs as much as the dearest step.
            best[end] = max(best[k] + v.score.get(text[k:end], v.worst if end == k + 1 else -1e30) for k in range(end))
        assert abs(sum(v.of_word(w)[0] for w in v.word.findall(text)) - best[-1]) < 1e-6
        assert "".join(v.word.findall(text)) == text


def test_pieces_round_trip(odd_docs, no_docs):
    path = pieces.default_pieces()
    rows = pieces.encode_pieces(odd_docs, path, chunk=1000).collect()
    assert len(rows) == odd_docs.count()
    assert all(pieces.vocabulary(path).decode(bytes(r.ids)) == (r.text or "") for r in rows)
    assert pieces.encode_pieces(no_docs, path).count() == 0


def test_shards_are_even_and_gapless(spark, mid_dir, odd_docs, no_docs):
    rows = sharding.shard_documents(spark.read.parquet(f"{mid_dir}/documents.parquet"), 7).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 7 and max(size.values()) - min(size.values()) < 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(odd_docs, target_bytes=20000).count() == odd_docs.count()
    assert sharding.shard_documents(no_docs, 3).count() == 0


def test_fingerprints(odd_docs, no_docs):
    rows = fingerprints.fingerprint_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    of = {r.doc_id: r.fingerprint for r in rows}
    assert of[0] == of[1] and of[4] == of[5] != of[8]
    assert next(r.near_next for r in rows if r.doc_id == 8) > 0.9
    assert fingerprints.fingerprint_edits(no_docs).count() == 0


def test_documents_on_one_topic_are_packed_together(spark):
    draw = random.Random(8)
    words = ["red blue green pink grey brown white black".split(), "iron gold zinc lead tin nickel silver copper".split()]
    docs = spark.createDataFrame([(k, " ".join(draw.choices(words[k % 2], k=60))) for k in range(400)], "doc_id long, text string").repartition(4)
    found = topics.fit_topics(docs, default_tokenizer())
    topic = {r.doc_id: r.topic for r in packing.encode_documents(docs, default_tokenizer(), found).collect()}
    assert not {topic[k] for k in range(0, 400, 2)} & {topic[k] for k in range(1, 400, 2)}
    windows = collections.defaultdict(set)
    for r in packing.pack_documents(docs, default_tokenizer(), window=256).collect():
        windows[r.sequence_id].add(r.doc_id % 2)
    assert sum(len(w) == 2 for w in windows.values()) <= len(windows) // 10


def test_ids_keep_their_value_in_two_or_four_bytes():
    for ids in ([0, 65535], [0, 65536], [7]):
        assert packing.unpacked(len(ids), packing.packed(np.array(ids))).tolist() == ids
