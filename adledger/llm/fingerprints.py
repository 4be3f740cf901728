"""Order-independent document fingerprints that can be updated in place.

Each paragraph is hashed to two wide vectors, and a document's fingerprint is
their sum: four numbers modulo 2**64 from the whole paragraph, for equality, and
128 numbers modulo 2**16 from its word triples, each adding +1 or -1 everywhere,
for likeness. Adding or deleting a paragraph adds or subtracts its vectors.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import table

EXACT, WIDE = 4, 128
TRIPLE = 3
SALTS = 64
Print = tuple[np.ndarray, np.ndarray]


def mixed(x: np.ndarray) -> np.ndarray:
    """A good 64-bit mix of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paragraph_print(paragraph: str) -> Print:
    data = paragraph.encode("utf-8")
    exact = np.frombuffer(hashlib.blake2b(data, digest_size=8 * EXACT).digest(), dtype="<u8")
    words = data.split()
    if not words:
        return exact, np.zeros(WIDE, dtype=np.uint16)
    h = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    size = min(TRIPLE, len(h))
    key = np.zeros(len(h) - size + 1, dtype=np.uint64)
    for i in range(size):
        key = mixed(key + h[i : len(h) - size + 1 + i] + np.uint64(0x9E3779B97F4A7C15))
    wide = np.zeros(WIDE, dtype=np.int64)
    for at in range(0, len(key), 1 << 16):
        part = key[at : at + (1 << 16)]
        bits = np.stack([mixed(part + np.uint64(i + 1)) for i in range(WIDE // 64)], axis=1)
        ones = np.unpackbits(bits.view(np.uint8).reshape(len(part), -1), axis=1).sum(axis=0, dtype=np.int64)
        wide += 2 * ones - len(part)
    return exact, wide.astype(np.uint16)


def text_print(text: str | None) -> Print:
    """Sum of the prints of a text's lines; a null text counts as empty, that is one empty line."""
    exact, wide = np.zeros(EXACT, dtype=np.uint64), np.zeros(WIDE, dtype=np.uint16)
    for paragraph in (text or "").split("\n"):
        e, w = paragraph_print(paragraph)
        exact, wide = exact + e, wide + w
    return exact, wide


def to_hex(own: Print) -> str:
    return own[0].astype("<u8").tobytes().hex() + own[1].astype("<u2").tobytes().hex()


def from_hex(text: str) -> Print:
    data = bytes.fromhex(text)
    return np.frombuffer(data[: 8 * EXACT], dtype="<u8"), np.frombuffer(data[8 * EXACT :], dtype="<u2")


def update_fingerprints(prints: DataFrame, changes: DataFrame) -> DataFrame:
    """``prints(doc_id, fingerprint)`` after paragraphs were inserted or deleted, without reading the texts.

    ``changes(doc_id, paragraph, count)`` says how many copies of a paragraph (a line)
    a document gains, or loses if negative. Documents without changes keep their
    fingerprint, and changes of unknown or null ids are ignored. Null paragraphs count
    as empty ones. A document id should have one fingerprint; repeated ones are each
    updated. The order of changes does not matter.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[int, Print] = {}
            for doc_id, paragraph, count in zip(batch["doc_id"], batch["paragraph"], batch["count"]):
                exact, wide = paragraph_print(paragraph or "")
                old = sums.get(doc_id, (np.uint64(0), np.uint16(0)))
                sums[doc_id] = old[0] + exact * np.int64(count).view(np.uint64), old[1] + wide * np.int64(count).astype(np.uint16)
            yield pd.DataFrame({"doc_id": list(sums), "change": [to_hex(x) for x in sums.values()]}).astype({"doc_id": "int64"})

    def total(doc_prints: np.ndarray) -> str:
        exact, wide = zip(*map(from_hex, doc_prints))
        return to_hex((np.sum(exact, axis=0, dtype=np.uint64), np.sum(wide, axis=0, dtype=np.uint16)))

    @F.pandas_udf("string")
    def summed(found: pd.Series) -> pd.Series:
        return found.map(total)

    known = changes.where("doc_id is not null and count <> 0").select("doc_id", "paragraph", F.col("count").cast("long"))
    parts = known.mapInPandas(add_up, "doc_id long, change string")
    # A batch leaves one sum per document, and those of a document with many changes are dealt over several groups.
    some = parts.groupBy("doc_id", F.pmod(F.xxhash64("change"), F.lit(SALTS)).alias("salt")).agg(F.collect_list("change").alias("found"))
    sums = some.select("doc_id", summed("found").alias("change")).groupBy("doc_id").agg(F.collect_list("change").alias("found"))
    joined = prints.select("doc_id", "fingerprint").join(sums, "doc_id", "left")
    both = F.concat(F.array("fingerprint"), F.coalesce("found", F.array().cast("array<string>")))
    return joined.select("doc_id", summed(both).alias("fingerprint"))


def likeness(a: Print, b: Print) -> float:
    """Estimated share of word triples that two texts have in common; 1 for equal prints."""
    if (a[0] == b[0]).all() and (a[1] == b[1]).all():
        return 1.0
    x, y = a[1].view(np.int16).astype(float), b[1].view(np.int16).astype(float)
    size = (x @ x + y @ y) / 2
    return float(np.clip(x @ y / size, 0.0, 1.0)) if size else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of the following text's start."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt by ranges of doc_id, with the first of each range repeated at the end of the one before.

    Gives ``(range, guest, doc_id, text)``, sorted so that each row is followed by
    the next document. The bounds are ``parts`` quantiles of the ids.
    """
    steps = [i / parts for i in range(parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or []
    smallest = docs.agg(F.min("doc_id")).first()[0]
    bounds = sorted({smallest, *bounds} - {None}) or [0]
    listed = F.array(*[F.lit(b).cast("long") for b in bounds])
    own = F.greatest(F.size(F.filter(listed, lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    before = F.pmod(own - 1, F.lit(len(bounds)))
    host = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.array_contains(listed, F.col("doc_id")), F.array(host, visit)).otherwise(F.array(host))
    dealt = docs.select("doc_id", "text", F.explode(places).alias("place")).select("place.*", "doc_id", "text")
    return dealt.repartition(parts, "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def fingerprint_documents(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)`` and of each text edited with the next one.

    Gives ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)`` per row. The next document is the one that follows
    by doc_id, then by text; the last is followed by the first. Null texts count
    as empty, null ids come first, and other columns are ignored.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch["range"], batch["guest"], batch["doc_id"].astype("Int64"), batch["text"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last, out = None, []
        for place, guest, doc_id, text in rows(batches):
            text = text or ""
            if last and last[0] == place and last[1]:
                continue  # a second guest: the range has met its next document
            own = text_print(text)
            if last and last[0] == place:
                _, _, last_id, last_text, last_print = last
                new = edited(last_text, text)
                new_print = text_print(new)
                out.append((last_id, len(last_text), hashlib.sha256(new.encode("utf-8")).hexdigest(), to_hex(last_print),
                            to_hex(new_print), likeness(last_print, new_print), likeness(last_print, own)))
            last = (place, guest, doc_id, text, own)
            if len(out) == 1000:
                yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
                out = []
        yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64", "n_chars": "int64", "near_edited": float, "near_next": float})

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs.select("doc_id", "text"), parts).mapInPandas(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it compares with an edited text and the next document."""
    return fingerprint_documents(table(spark, folder, "documents"))
