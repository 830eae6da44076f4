"""Words of many texts at once, numbered by a dictionary of their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyline.llm.hashing import word_hashes

BLOCK_BYTES = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LINE_BREAK = 10


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters A-Z, a-z and U+00C0 to U+00FF."""
    plain = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    lead = data == 0xC3
    accented = lead.copy()
    accented[1:] |= lead[:-1]
    return plain | accented


def numbered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.StringArray]:
    """The number of each word ``data[start:end]`` and the distinct words in order of their numbers."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    kept = data[np.cumsum(step[:-1], dtype=np.int8).view(bool)]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept)).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary


def hashes_of(words: pa.StringArray) -> np.ndarray:
    """One stable hash for each word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    return word_hashes(np.frombuffer(data, np.uint8), offsets[:-1], offsets[1:])


def parts(text: bytes, breaks: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a long text at bytes that ``breaks`` marks, into parts of about ``limit`` bytes."""
    while len(text) > limit:
        places = np.flatnonzero(breaks[np.frombuffer(text, np.uint8)])
        if not len(places):
            break
        at = places[max(np.searchsorted(places, limit) - 1, 0)] + 1
        yield text[:at]
        text = text[at:]
    yield text


def blocks(rows: Iterable[tuple[str, bytes]], breaks: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[str, np.ndarray]]:
    """Texts with the same label put together, a line break after each, in blocks of about ``limit`` bytes.

    Labels whose texts are fewer wait; all together hold at most four times ``limit``.
    """
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for label, text in rows:
        for part in parts(text, breaks, limit):
            held.setdefault(label, []).append(part)
            size[label] = size.get(label, 0) + len(part) + 1
            full = [label] if size[label] >= limit else list(held) if sum(size.values()) >= 4 * limit else []
            for done in full:
                del size[done]
                yield done, _joined(held.pop(done))
    for label, texts in held.items():
        yield label, _joined(texts)


def _joined(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
