"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments, each read as a word of the
binary Golay code of length 23. Each word lies within distance 4 of one to six
codewords, and two words that differ in at most two bits share one of them.
With at most four differing bits in all, either one segment is equal and another
differs in at most two bits, or all three differ in at most two. A key for the first
case is a whole segment and a codeword near another, for the second a codeword near
each. So every pair within four bits shares a key of 33 bits or more, which few
unrelated fingerprints do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.components import linked_components
from adledger.llm.storage import stored, table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the code's polynomial; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: up to six error patterns of at most 4 bits, the lightest first, and their number."""
    masks = np.zeros((2048, 6), dtype=np.int64)
    found = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], dtype=np.int64)
        for pattern, s in zip(patterns.tolist(), syndrome(patterns).tolist()):
            masks[s, found[s]] = pattern
            found[s] += 1
    return masks, found


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords near each word, as six columns, and which columns hold one."""
    masks, found = error_patterns()
    s = syndrome(words)
    return (words[:, None] ^ masks[s]) >> 11, np.arange(6) < found[s][:, None]


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, position)`` of all keys of the fingerprints (unsigned 64-bit)."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [near_codewords(p) for p in parts]
    keys, rows = [], []

    def add(kind: int, key: np.ndarray, held: np.ndarray) -> None:
        at = np.nonzero(held)[0]
        keys.append(key[at] | kind << 40)
        rows.append(at)

    for kind, (whole, other) in enumerate(permutations(range(3), 2)):
        codes, held = near[other]
        for i in range(codes.shape[1]):
            add(kind, parts[whole] << 12 | codes[:, i], held[:, i])
    for i, j, k in product(range(6), repeat=3):
        (a, in_a), (b, in_b), (c, in_c) = near
        add(6, a[:, i] << 24 | b[:, j] << 12 | c[:, k], in_a[:, i] & in_b[:, j] & in_c[:, k])
    return np.concatenate(keys), np.concatenate(rows)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of each whole text as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    Texts link when their fingerprints differ in at most ``max_bits`` (0 to 4)
    bits; ``component_id`` is the smallest doc_id reachable. Null and wordless
    texts have fingerprint zero and link like any other. Repeated rows stay
    repeated; a null doc_id is never a component's id unless it has no other.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["bits"].to_numpy(dtype=np.int64)
            key, row = golay_keys(own.view(np.uint64))
            yield pd.DataFrame({"key": key, "id": own[row]})

    marked = stored(with_fingerprint(docs, shingle_words))
    texts = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    # A fingerprint gives many keys, so the small table of fingerprints is spread over all tasks first.
    spread = texts.select("bits").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bits")
    members = stored(spread.mapInPandas(keys, "key long, id long"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    groups = linked_components(members, lambda pairs: pairs.where(near)).toDF("bits", "group")
    grouped = stored(texts.join(groups, "bits", "left").select("bits", "first_id", F.coalesce("group", "bits").alias("group")))
    smallest = stored(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")))
    ids = stored(grouped.join(smallest, "group").select("bits", "component_id"))
    return marked.join(ids, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_components(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat one doc_id, a single one stays; rows without an id stay.
    """
    kept = simhash_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.where("doc_id is not null").join(stored(kept), "doc_id").dropDuplicates(["doc_id"]).select(docs.columns).union(unnamed)
