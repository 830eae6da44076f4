"""Encoding whole texts with a tokenizer file, many at a time, remembering words already seen."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.common import free_memory

END_ID = 2
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and (c.isascii() or c >= "À"))
# ASCII marks other than the apostrophe, which starts contractions.
_MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
_RUN = re.compile(f"[{_LETTERS}]+|[{re.escape(_MARKS)}]+")
_MOST_RUNS = 300_000
_LONGEST_RUN = 64
_SLICE_BYTES = 4 << 20
_BLOCK_RUNS = 1 << 15


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + count]`` in the given order, one after the other.

    Places are worked out for a block of runs at a time, since they take several times the memory of the values.
    """
    blocks = [values[:0]]
    for first in range(0, len(order), _BLOCK_RUNS):
        block = order[first:first + _BLOCK_RUNS]
        n = counts[block]
        at = np.repeat(starts[block] - (np.cumsum(n) - n), n)
        at += np.arange(len(at))
        blocks.append(values[at])
    return np.concatenate(blocks)


class WordEncoder:
    """The ids of texts, as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space and marks word ends gives each word
    between blanks the same ids wherever it stands.  For such a tokenizer each
    distinct word of a batch is looked at once, as a run of Latin letters and
    the marks behind it where it has that form, and the ids of runs are kept
    for later batches; the result equals encoding the whole text.  Any other
    tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        split = json.dumps(settings.get("pre_tokenizer"))
        self._by_word = bool(settings["model"].get("end_of_word_suffix")) and '"add_prefix_space": false' in split and "\\s" in split
        # Runs seen lately, and those seen before them.
        self._runs: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._letters: dict[str, str] = {}

    def encode(self, text: str | None) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0][:-1].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text closed by the end id, and where each text ends."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            parts = [self._direct(text) + pack_ids([END_ID]) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(parts), "<u4"), np.cumsum([len(p) // 4 for p in parts])
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, starts, counts = self._word_ids(words.dictionary)
        # The end id counts as one more word, which closes each text.
        ids, starts, counts = np.append(ids, np.uint32(END_ID)), np.append(starts, len(ids)), np.append(counts, 1)
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(counts) - 1)
        return _gather(ids, starts, counts, order), np.cumsum(counts[order])[ends + np.arange(len(ends))]

    def _direct(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, one word after the other, with each word's start and number of ids."""
        marks = pc.utf8_ltrim(words, _LETTERS)
        plain = pc.equal(pc.utf8_ltrim(marks, _MARKS), "")
        first = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, _MARKS)), words)
        runs = pa.concat_arrays([first, pc.if_else(plain, marks, "")]).dictionary_encode()
        texts = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [self._new_run(run) if ids is None else ids for run, ids in zip(texts, map(self._runs.get, texts))]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # The two runs of a word stand side by side.
        order = runs.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = _gather(np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size, size, order)
        counts = size[order].reshape(-1, 2).sum(1)
        return ids, np.cumsum(counts) - counts, counts

    def _new_run(self, run: str) -> bytes:
        ids = self._older.get(run)
        if ids is None:
            ids = self._single(run) if _RUN.fullmatch(run) else self._direct(run)
        if len(run) <= _LONGEST_RUN:
            if len(self._runs) >= _MOST_RUNS:
                self._runs, self._older = {}, self._runs
            self._runs[run] = ids
        return ids

    def _single(self, run: str) -> bytes:
        """Ids of a run of small Latin letters or of marks: a single word to the model, in which ASCII stands for itself."""
        if not run.isascii():
            for c in set(run).difference(self._letters):
                self._letters[c] = self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
            run = "".join(map(self._letters.__getitem__, run))
        return pack_ids([t.id for t in self._model.tokenize(run)])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and process, so that it keeps its words between batches."""
    return WordEncoder(path)


def encoded_documents(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each row's ``doc_id`` and the ids of its ``text``, closed by the end id; a few megabytes of text are encoded at once."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(size // _SLICE_BYTES)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            part, start = batch.slice(first, last - first), 0
            ids, ends = encoder(tokenizer).encode_all(part.column("text"))
            for doc_id, end in zip(part.column("doc_id").to_pylist(), ends.tolist()):
                yield doc_id, ids[start:end]
                start = end
    free_memory()
