"""Splitting texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation has the highest sum of piece scores.  It is found text
by text; texts longer than ``CHUNK`` characters are cut into chunks that are
worked on independently:

1. For each chunk, a transfer matrix holds the best score from every entry
   state to every exit state.  A state is the number of characters by which a
   piece reaches over the cut.
2. The matrices combine associatively, with maximum for sum and sum for
   product, which gives the best state at each cut.
3. Each chunk is then completed on its own between its two known states.  Only
   its first and last words depend on them; the pieces of all words between
   are found together with the matrix.

So a long text gets the same score as if it were segmented in one go.

A space becomes the mark that vocabularies use for it, and one is put in
front of the text.  Characters outside the vocabulary become byte pieces, so
decoding gives back the text exactly (but for that mark itself, which decodes
as a space).  Null texts count as empty and have no pieces.
"""

from __future__ import annotations

import math
import os
import re
import string
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, read_documents, rows_in
from tallyline.session import new_state_dir

CHUNK = 16384
SPACE = "▁"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_NEVER = -1e30
_MOST_WORDS = 250_000


def default_pieces() -> str:
    """Path of the piece vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A vocabulary with its scores, and segmentation of short strings.

    Vocabularies whose scores are just ranks get scores by Zipf's law.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        scores = [model.get_score(i) for i in range(n)]
        ranked = all(s == int(s) for s in scores)
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.text = [model.id_to_piece(i) for i in range(n)]
        self.score = {self.text[i]: (-math.log(2 - scores[i]) if ranked else scores[i]) for i in plain}
        self.id = {self.text[i]: i for i in plain}
        self.byte = {int(self.text[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.bytes_of = [p.replace(SPACE, " ").encode() for p in self.text]
        for b, i in self.byte.items():
            self.bytes_of[i] = bytes([b])
        self.worst = min(self.score.values()) - 10
        self.longest = max(map(len, self.score))
        # All beginnings of pieces, so that a search stops where no piece goes on; those that are no piece never win.
        self.begins = {p[:k]: self.worst if k == 1 else _NEVER for p in self.score for k in range(1, len(p))} | self.score
        # A new word starts at a space that follows another character, unless some piece spans such a place.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score)
        self.word = re.compile(".+" if joined else self._word_pattern(), re.DOTALL)
        self.known: dict[str, tuple[float, bytes]] = {}

    def _word_pattern(self) -> str:
        """Words as short as pieces allow, so that few distinct ones have to be segmented.

        Besides spaces, line breaks end a word if no piece joins them to
        anything else, and marks that follow a letter in no piece do after letters.
        """
        spelt = "\0".join(self.score)
        alone = "".join(c for c in "\n\r\t" if not re.search(f"[^\0{SPACE}{c}]{c}|{c}[^\0{c}]", spelt)) or "\0"
        after = "".join(c for c in string.punctuation if not re.search(f"[{_LETTERS}]{re.escape(c)}", spelt)) or "\0"
        other = f"^{SPACE}{alone}{_LETTERS}"
        more = f"(?:[{other}{re.escape(after)}][{other}]*[{_LETTERS}]*)*"
        return f"{SPACE}*[{alone}]+|{SPACE}*(?:[{other}]+[{_LETTERS}]*|[{_LETTERS}]+){more}|{SPACE}+"

    def best(self, text: str, entry: int = 0, reach: int = 0) -> tuple[float, list[str]]:
        """Best score and pieces for ``text[entry:]``.

        The last ``reach`` characters belong to the next chunk: one piece must
        start before them and end with the text.
        """
        n = len(text)
        cut = n - reach
        score, back = [_NEVER] * (n + 1), [0] * (n + 1)
        score[entry] = 0.0
        for start in range(entry, cut):
            if score[start] == _NEVER:
                continue
            for end in range(start + 1, min(start + self.longest, n) + 1):
                s = self.begins.get(text[start:end])
                if s is None:
                    if end > start + 1:
                        break
                    s = self.worst
                if score[start] + s > score[end] and not cut < end < n:
                    score[end], back[end] = score[start] + s, start
        if score[n] == _NEVER:
            return _NEVER, []
        found, end = [], n
        while end > entry:
            found.append(text[back[end]:end])
            end = back[end]
        return score[n], found[::-1]

    def ids(self, found: list[str]) -> bytes:
        out: list[int] = []
        for piece in found:
            known = self.id.get(piece)
            out.extend([known] if known is not None else [self.byte[b] for b in piece.encode("utf-8", "surrogatepass")])
        return struct.pack(f"<{len(out)}I", *out)

    def of_word(self, word: str) -> tuple[float, bytes]:
        """Score and ids of a whole word, remembered."""
        known = self.known.get(word)
        if known is None:
            score, found = self.best(word)
            known = score, self.ids(found)
            if len(word) <= 64:
                if len(self.known) >= _MOST_WORDS:
                    self.known = {}
                self.known[word] = known
        return known

    def parts(self, text: str) -> tuple[str, float, bytes, str | None]:
        """A chunk's first word, the score and ids of all words between, and its last word (null if there is just one)."""
        words = self.word.findall(text)
        if len(words) < 2:
            return text, 0.0, b"", None
        middle = list(map(self.of_word, words[1:-1]))
        return words[0], sum(score for score, _ in middle), b"".join([ids for _, ids in middle]), words[-1]

    def transfer(self, first: str, inner: float, last: str | None, ahead: str) -> np.ndarray:
        """Best score from each entry state to each exit state of a chunk, given its ``parts``."""
        size = self.longest
        matrix = np.full((size, size), _NEVER)
        if last is None:
            for i in range(min(size, len(first) + 1)):
                for j in range(min(size - 1, len(ahead)) + 1):
                    matrix[i, j] = self.best(first + ahead[:j], i, j)[0]
            return matrix
        enter = [self.best(first, i)[0] for i in range(min(size, len(first) + 1))]
        leave = [self.best(last + ahead[:j], 0, j)[0] for j in range(min(size - 1, len(ahead)) + 1)]
        matrix[:len(enter), :len(leave)] = np.maximum(np.add.outer(enter, leave) + inner, _NEVER)
        return matrix

    def between(self, first: str, middle: bytes, last: str | None, ahead: str, entry: int, leave: int) -> bytes:
        """Ids of a chunk's pieces between two known states."""
        if last is None:
            return self.ids(self.best(first + ahead[:leave], entry, leave)[1])
        return self.ids(self.best(first, entry)[1]) + middle + self.ids(self.best(last + ahead[:leave], 0, leave)[1])

    def decode(self, ids: bytes) -> str:
        raw = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Pieces:
    return Pieces(path)


def marked(text: str) -> str:
    """The text as vocabularies spell it: marks for spaces, and one in front."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut, the text's two ends included, on the best path through all chunks."""
    at = np.full(len(matrices[0]), _NEVER)
    at[0] = 0
    reached = [at]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(0))
    states = [0]
    for m, before in zip(reversed(matrices), reversed(reached[:-1])):
        states.append(int((before + m[:, states[-1]]).argmax()))
    return states[::-1]


_ENCODED = pa.schema([("row", pa.string()), ("ids", pa.binary())])
_CHUNKS = pa.schema([("row", pa.string()), ("chunk", pa.int32()), ("text", pa.string()), ("ahead", pa.string())])
_MATRICES = pa.schema([
    ("row", pa.string()), ("chunk", pa.int32()), ("matrix", pa.binary()), ("first", pa.string()), ("middle", pa.binary()), ("last", pa.string()), ("ahead", pa.string()),
])
_STATES = pa.schema([("row", pa.string()), ("chunk", pa.int32()), ("entry", pa.int32()), ("leave", pa.int32())])
_PARTS = pa.schema([("row", pa.string()), ("chunk", pa.int32()), ("ids", pa.binary())])


def _mapped(df: DataFrame, rows, schema: pa.Schema) -> DataFrame:
    from pyspark.sql.pandas.types import from_arrow_schema

    return df.mapInArrow(lambda b: batches_of(rows(rows_in(b)), schema, weight=lambda r: 64 + sum(len(x) for x in r if isinstance(x, (str, bytes)))), from_arrow_schema(schema))


def encode_long(texts: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """Piece ids of long texts (``row``, ``text``), each chunk worked on by itself."""

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        reach = vocabulary(path).longest - 1
        for row, text in rows:
            text = marked(text)
            for k, at in enumerate(range(0, len(text), chunk)):
                yield row, k, text[at:at + chunk], text[at + chunk:at + chunk + reach]

    def matrices(rows: Iterable[tuple]) -> Iterator[tuple]:
        for row, k, text, ahead in rows:
            first, inner, middle, last = vocabulary(path).parts(text)
            yield row, k, vocabulary(path).transfer(first, inner, last, ahead).tobytes(), first, middle, last, ahead

    def states(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        found = [np.frombuffer(m, float) for m in table.column("matrix").to_pylist()]
        size = math.isqrt(len(found[0]))
        path_states = best_states([m.reshape(size, size) for m in found])
        return pa.Table.from_arrays(
            [table.column("row"), table.column("chunk"), pa.array(path_states[:-1], pa.int32()), pa.array(path_states[1:], pa.int32())], schema=_STATES
        )

    def segment(rows: Iterable[tuple]) -> Iterator[tuple]:
        for row, k, *parts in rows:
            yield row, k, vocabulary(path).between(*parts)

    chunks = _mapped(texts.select("row", "text"), cut, _CHUNKS).repartition("row", "chunk")
    kept = new_state_dir(texts.sparkSession, "pieces")
    _mapped(chunks, matrices, _MATRICES).write.parquet(kept)
    segmented = texts.sparkSession.read.parquet(kept)
    # One small matrix for each chunk of a text.
    known = segmented.select("row", "chunk", "matrix").groupBy("row").applyInArrow(states, "row string, chunk int, entry int, leave int")
    parts = _mapped(segmented.join(known, ["row", "chunk"]).select("row", "chunk", "first", "middle", "last", "ahead", "entry", "leave"), segment, _PARTS)
    ordered = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return ordered.select("row", F.expr("aggregate(parts, cast('' as binary), (s, p) -> concat(s, p.ids))").alias("ids"))


def encode_pieces(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` (little-endian, 32 bits each) of every document."""

    def whole(batches):
        pieces = vocabulary(path)
        for batch in batches:
            ids = [b"".join([pieces.of_word(w)[1] for w in pieces.word.findall(marked(t.as_py() or ""))]) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=["doc_id", "text", "ids"])

    texts = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    schema = texts.withColumn("ids", F.lit(b"")).schema
    short = texts.where(~long).mapInArrow(whole, schema)
    # Equal long texts are encoded once.
    keyed = texts.where(long).withColumn("row", F.sha2("text", 256))
    encoded = encode_long(keyed.select("row", "text").dropDuplicates(["row"]), path, chunk)
    return short.unionByName(keyed.join(encoded, "row").select("doc_id", "text", "ids"))


_DECODED = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("ids_crc32", pa.int64()), ("round_trip", pa.bool_())])


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: number and checksum of its pieces, and whether the text came back."""
    import zlib

    path = default_pieces()

    def decoded(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, ids in rows:
            back = vocabulary(path).decode(ids) if ids else ""
            yield doc_id, len(ids) // 4, zlib.crc32(ids), back == (text or "").replace(SPACE, " ")

    docs = read_documents(spark, tables_dir).withColumn("doc_id", F.col("doc_id").cast("long"))
    return _mapped(encode_pieces(docs, path), decoded, _DECODED)
