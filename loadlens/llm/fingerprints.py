"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table over the 64-bit digests of a text's paragraphs.
Every digest is added to three cells; a cell holds a count, the XOR of its digests and the XOR of
their check sums. Subtracting two tables leaves only the paragraphs that differ, and peeling (take a
cell with one digest, remove that digest everywhere, repeat) recovers them. If peeling gets stuck, it
is tried again on larger tables. A text's own table is large enough to be peeled on its own, so the
larger tables come from the fingerprints alone, not from the texts.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.session import ship_package

#: A line, or a stretch of sentences of a long line.
_PARAGRAPH = re.compile(r"[^\n]{60,200}?[.!?](?=\s)|[^\n]{1,200}")
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
_LEAST = 8
#: A digest's three places in a table take this many bits each from the digest itself. Larger tables take
#: the bits above from a hash of the digest, one for each place.
_OWN_BITS = 21
_PLACES = ((0, 0xC2B2AE3D27D4EB4F), (21, 0x165667B19E3779F9), (42, 0xD6E8FEB86659FD93))
BATCH_ROWS = 1000


@dataclass
class Sketch:
    items: int
    cells: np.ndarray


def paragraph_digests(text: str) -> list[int]:
    """One digest per paragraph; equal paragraphs are told apart by how often they came before."""
    seen: Counter = Counter()
    out = []
    for paragraph in map(str.strip, _PARAGRAPH.findall(text)):
        if paragraph:
            seen[paragraph] += 1
            out.append(xxhash.xxh64_intdigest(paragraph.encode("utf-8", "surrogatepass"), seen[paragraph]))
    return out


def _check(digests: np.ndarray) -> np.ndarray:
    return ((digests * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def build(digests: list[int], size: int) -> Sketch:
    """Table of ``size`` cells (a power of two) with all digests."""
    values = np.array(digests, dtype=np.uint64)
    cells = np.zeros(size, dtype=_CELL)
    for shift, factor in _PLACES:
        at = (values >> np.uint64(shift)) & np.uint64((1 << _OWN_BITS) - 1)
        if size > 1 << _OWN_BITS:
            at |= (values * np.uint64(factor)) >> np.uint64(32) << np.uint64(_OWN_BITS)
        at = (at & np.uint64(size - 1)).astype(np.int64)
        np.add.at(cells["count"], at, 1)
        np.bitwise_xor.at(cells["digest"], at, values)
        np.bitwise_xor.at(cells["check"], at, _check(values))
    return Sketch(len(digests), cells)


def peel(cells: np.ndarray) -> tuple[list[int], list[int]] | None:
    """Digests only in the first and only in the second table of a difference; None if it gets stuck."""
    counts, digests, checks = (cells[name].tolist() for name in _CELL.names)
    last, own, sides = len(cells) - 1, (1 << _OWN_BITS) - 1, ([], [])
    mask = min(last, own)
    waiting = [at for at, count in enumerate(counts) if count in (1, -1)]
    while waiting:
        at = waiting.pop()
        count, digest = counts[at], digests[at]
        check = (digest * 0x9E3779B97F4A7C15 >> 32) & 0xFFFFFFFF
        if count not in (1, -1) or checks[at] != check:
            continue
        sides[count < 0].append(digest)
        places = digest & mask, (digest >> 21) & mask, (digest >> 42) & mask
        if last > own:
            places = [place | ((digest * factor & 0xFFFFFFFFFFFFFFFF) >> 32 << _OWN_BITS) & last
                      for place, (_, factor) in zip(places, _PLACES)]
        for cell in places:
            counts[cell] -= count
            digests[cell] ^= digest
            checks[cell] ^= check
            waiting.append(cell)
    return None if any(counts) or any(digests) else sides


def sketch(text: str) -> Sketch:
    """The smallest table of the text's paragraphs that can be peeled on its own."""
    digests = paragraph_digests(text)
    size = _LEAST
    while size < 1.4 * len(digests):
        size *= 2
    while True:
        made = build(digests, size)
        if peel(made.cells) is not None:
            return made
        size *= 2


def dump(made: Sketch) -> str:
    return base64.b64encode(np.uint32(made.items).tobytes() + made.cells.tobytes()).decode()


_recent: dict[bytes, str] = {}


def fingerprint_text(text: str) -> str:
    """Fingerprint of one text; texts met again shortly after are not sketched anew."""
    key = xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))
    if key not in _recent:
        if len(_recent) >= 4 * BATCH_ROWS:
            _recent.clear()
        _recent[key] = dump(sketch(text))
    return _recent[key]


def load(fingerprint: str) -> Sketch:
    data = base64.b64decode(fingerprint)
    return Sketch(int(np.frombuffer(data[:4], np.uint32)[0]), np.frombuffer(data[4:], _CELL))


def _resized(made: Sketch, size: int) -> np.ndarray:
    """The same paragraphs in a table of another size: folded, or peeled and built anew."""
    if size > len(made.cells):
        return build(peel(made.cells)[0], size).cells
    folds = made.cells.reshape(-1, size)
    out = np.zeros(size, dtype=_CELL)
    out["count"] = folds["count"].sum(axis=0)
    for name in ("digest", "check"):
        out[name] = np.bitwise_xor.reduce(folds[name], axis=0)
    return out


def differing_paragraphs(one: str, two: str) -> tuple[list[int], list[int]]:
    """Digests of the paragraphs that only the first and only the second fingerprint has."""
    if one == two:
        return [], []
    first, second = load(one), load(two)
    size = min(len(first.cells), len(second.cells))
    while size < 1.2 * abs(first.items - second.items):
        size *= 2
    while True:
        left, right = _resized(first, size), _resized(second, size)
        cells = np.zeros(size, dtype=_CELL)
        cells["count"] = left["count"] - right["count"]
        for name in ("digest", "check"):
            cells[name] = left[name] ^ right[name]
        if (found := peel(cells)) is not None:
            return found
        size *= 2


def likeness(one: str, two: str) -> float:
    """Share of paragraphs that two fingerprints have in common, 0 to 1; equal texts give 1."""
    if one == two:
        return 1.0
    left, right = differing_paragraphs(one, two)
    return 1 - (len(left) + len(right)) / max(1, load(one).items + load(two).items)


def fingerprint(text: str) -> Column:
    """Fingerprint of a whole text column; null counts as empty."""
    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(value or "") for value in texts], dtype=object)

    return made(F.col(text))


def fingerprint_versions(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint`` of ``text`` and compare it with other text columns of the same row.

    ``others`` maps a text column to a name x; each adds ``x_fingerprint`` and ``near_x`` (0 to 1).
    Columns of these names are replaced. As each row holds several whole texts, the session hands
    them to Python workers in batches of ``BATCH_ROWS`` rows at most from here on.
    """
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(batch_rows)) <= BATCH_ROWS:
        rows.sparkSession.conf.set(batch_rows, str(BATCH_ROWS))

    @F.pandas_udf("double")
    def near(ones: pd.Series, twos: pd.Series) -> pd.Series:
        return pd.Series([likeness(one, two) for one, two in zip(ones, twos)], dtype=float)

    ship_package(rows.sparkSession)
    rows = rows.withColumns({"fingerprint": fingerprint(text)}
                            | {f"{name}_fingerprint": fingerprint(column) for column, name in others.items()})
    return rows.withColumns({f"near_{name}": near("fingerprint", f"{name}_fingerprint")
                             for name in others.values()})
