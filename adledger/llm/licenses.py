"""Find licence notices in texts by winnowed fingerprints and banded alignment."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from adledger.llm.notices import NOTICES
from adledger.llm.storage import table

GRAM_WORDS = 3
WINDOW = 2
BAND = 4
COVERAGE = 0.8
WORD = re.compile(r"\w+")
MATCHES = "doc_id long, license string, notice string, coverage double, start long, end long, matched string"


def winnow(words: list[str]) -> dict[int, list[int]]:
    """Fingerprints of a word list, the least hash of each window of word triples, with their positions."""
    crc = np.fromiter((zlib.crc32(w.encode("utf-8")) for w in words), dtype=np.uint64, count=len(words))
    if len(crc) < GRAM_WORDS:
        return {}
    grams = np.zeros(len(crc) - GRAM_WORDS + 1, dtype=np.uint64)
    for i in range(GRAM_WORDS):
        grams = (grams ^ crc[i : len(grams) + i]) * np.uint64(0x9E3779B97F4A7C15)
    picked = np.zeros(len(grams), dtype=bool)
    if len(grams) >= WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
        picked[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    else:
        picked[grams.argmin()] = True
    found: dict[int, list[int]] = {}
    for at in np.nonzero(picked)[0].tolist():
        found.setdefault(int(grams[at]), []).append(at)
    return found


def align(notice: list[str], words: list[str], shift: int) -> tuple[int, int, int]:
    """Most notice words matched in order near the diagonal ``shift``, and the first and last text word used."""
    best = {}
    for i, wanted in enumerate(notice):
        row = {}
        for d in range(-BAND, BAND + 1):
            at = i + shift + d
            # From the cell above, the text moves on by one; d + 1 skips a notice word, d - 1 a text word.
            options = [best.get(d + 1, (0, -1, -1)), row.get(d - 1, (0, -1, -1))]
            if 0 <= at < len(words) and words[at] == wanted:
                n, first, _ = best.get(d, (0, -1, -1))
                options.append((n + 1, at if first < 0 else first, at))
            else:
                options.append(best.get(d, (0, -1, -1)))
            row[d] = max(options, key=lambda x: (x[0], x[1]))
        best = row
    return max(best.values(), key=lambda x: (x[0], x[1]))


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """One row per licence notice found in ``docs(doc_id, text)``.

    ``coverage`` is the share of the notice's words matched in order; ``start`` and
    ``end`` are character positions in the whole text, and ``matched`` is the text
    between. Every number in a notice, such as a version, must be matched. Of notices
    that overlap, the one with most matched words is reported. Null and empty texts have none; repeated rows report each for
    itself; other columns are ignored.
    """
    listed = [(name, notice, WORD.findall(notice.lower())) for name, texts in notices.items() for notice in texts]
    index: dict[int, list[tuple[int, int]]] = {}
    for n, (_, _, words) in enumerate(listed):
        for gram, places in winnow(words).items():
            index.setdefault(gram, []).extend((n, at) for at in places)

    def matches(text: str) -> Iterator[tuple]:
        words = [w.lower() for w in WORD.findall(text)]
        grams = winnow(words)
        candidates = {(n, at - place) for gram in grams.keys() & index.keys() for n, place in index[gram] for at in grams[gram]}
        if not candidates:
            return
        found = []
        for n, shift in candidates:
            matched, first, last = align(listed[n][2], words, shift)
            numbers = {w for w in listed[n][2] if w.isdigit()}
            if matched >= coverage * len(listed[n][2]) and numbers.issubset(words[first : last + 1]):
                found.append((-matched, -matched / len(listed[n][2]), first, last, n))
        spans = [m.span() for m in WORD.finditer(text)]
        taken: set[int] = set()
        for matched, share, first, last, n in sorted(found):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                start, end = spans[first][0], spans[last][1]
                yield listed[n][0], listed[n][1], -share, start, end, text[start:end]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *m) for i, t in zip(batch["doc_id"].astype("Int64"), batch["text"]) if t for m in matches(t)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, MATCHES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))
