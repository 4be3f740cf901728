"""Align the tokens of two tokenizers and count which ids stand for the same text.

Exact copies of a text are aligned once. All distinct texts are cut into short
segments at white space, where both tokenizers start a new token; a segment's
alignment is computed once per worker and reused. Links between ids are counted
over all documents, weighted by each text's number of copies, and brought back to
the block of texts that they came from.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

#: A segment ends where white space follows other text; only a space or line feed ends one.
SEGMENT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*)?|\s+")
SPACE = "▁"
#: Distinct links of the texts in one block, about.
BLOCK_LINKS = 1 << 20
#: Characters of segments that a worker remembers, and of texts that it cuts at once.
REMEMBERED = 1 << 22
AT_ONCE = 1 << 20
#: Where byte-level tokenizers cut a text before they merge bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts that make up more than this share of all documents are joined apart; there are at most 1 / SHARE of them.
SHARE = 0.001
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Alignment(NamedTuple):
    """Tokens, groups and links of a segment; ``groups`` is written as ``a1,a2|b1;a3|b2,b3``."""

    n_a: int
    n_b: int
    n_groups: int
    links: list[int]
    groups: str


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts under a byte-level tokenizer (A) and a piece model with byte pieces (B).

    ``byte_vocabulary`` is the text of a tokenizer file whose merges are in the order
    of their ids.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        byte_of = byte_characters()
        vocabulary = json.loads(byte_vocabulary)["model"]["vocab"]
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if set(t) <= byte_of.keys() and not t.startswith("<|")}
        self.a = Encoding("byte-level", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(rf"[^\s{SPACE}][ \n{SPACE}]|[ {SPACE}]\n", p) for p in pieces):
            raise ValueError("the piece model has pieces that go on after white space")
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.bytes_a[i] = spelled
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(pieces)))]
        self.known: dict[str, Alignment | None] = {}
        self.held = 0

    def pieces(self, segments: list[str]) -> list[list[int]]:
        """Ids of the piece model for segments of texts with a space put before them."""
        # The model puts a space before whatever it reads, unless it reads nothing.
        found = self.b.encode([s[1:] if s[0] == " " else s for s in segments], num_threads=1)
        alone = [self.b.piece_to_id(SPACE)]
        return [alone if s == " " else ids if s[0] == " " else ids[1:] for s, ids in zip(segments, found)]

    def align(self, segment: str, a: list[int], b: list[int]) -> Alignment | None:
        """The alignment of a segment's tokens, or None if they do not spell it out."""
        spelled_a, spelled_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == segment.encode("utf-8", "replace"):
            return None
        links, groups, names = [], [], self.names
        i = j = 0
        group_a, group_b = names[a[0]], names[b[0]]
        ahead = len(spelled_a[0]) - len(spelled_b[0])
        while True:
            links.append(a[i] << 32 | b[j])
            if ahead < 0:
                i += 1
                group_a += "," + names[a[i]]
                ahead += len(spelled_a[i])
            elif ahead > 0:
                j += 1
                group_b += "," + names[b[j]]
                ahead -= len(spelled_b[j])
            else:
                groups.append(group_a + "|" + group_b)
                i, j = i + 1, j + 1
                if i == len(a):
                    return Alignment(i, j, len(groups), links, ";".join(groups))
                group_a, group_b = names[a[i]], names[b[j]]
                ahead = len(spelled_a[i]) - len(spelled_b[j])

    def segments(self, texts: list[str]) -> list[list[Alignment]]:
        """Alignments of the segments of each whole text; none if its tokens do not spell it out."""
        cut = [SEGMENT.findall(" " + text) for text in texts]
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        new = list(set().union(*cut).difference(self.known))
        # None of these refer to each other, so looking for cycles among them is in vain.
        gc.disable()
        for segment, b in zip(new, self.pieces(new)):
            self.known[segment] = self.align(segment, self.a.encode_ordinary(segment), b)
            self.held += len(segment)
        gc.enable()
        found = [list(map(self.known.__getitem__, segments)) for segments in cut]
        return [[] if None in segments else segments for segments in found]


@lru_cache(maxsize=1)
def worker_aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of a Python worker, which keeps its segments from task to task."""
    return Aligner(byte_vocabulary, piece_model)


TEXT_ROWS = (
    "block long, digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<int>, times array<int>, pairs array<long>, weights array<long>"
)
COLUMNS = [c.split()[0] for c in TEXT_ROWS.split(", ")]


def aligned_texts(texts: DataFrame, byte_vocabulary: str, piece_model: bytes, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Rows of ``TEXT_ROWS`` for ``texts(digest, text, copies)``, in blocks.

    A text's ``links`` are places in its block's ``pairs``, which stand in a row
    without digest together with the number of documents that hold each pair.
    """

    def close(block: int, rows: list[tuple], links: list[np.ndarray]) -> pd.DataFrame:
        pairs, places = np.unique(np.concatenate(links), return_inverse=True)
        sizes = [len(x) for x in links]
        weights = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(weights, places, np.repeat([r[1] for r in rows], sizes))
        own = np.split(places.astype(np.int32), np.cumsum(sizes)[:-1])
        texts = [(block, *r[:7], at, r[7], None, None) for r, at in zip(rows, own)]
        return pd.DataFrame([*texts, (block, *[None] * 9, pairs, weights)], columns=COLUMNS).astype(
            {c: "Int64" for c in COLUMNS[2:7]}
        )

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = worker_aligner(byte_vocabulary, piece_model)
        block, rows, links, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            # Texts are cut together up to a number of characters, a longer one alone.
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // AT_ONCE):
                for digest, copies, found in zip(some["digest"], some["copies"], aligner.segments(some["text"].to_list())):
                    every = np.fromiter(chain.from_iterable(map(attrgetter("links"), found)), dtype=np.int64)
                    own, times = np.unique(every, return_counts=True)
                    spelled = hashlib.sha256(";".join([x.groups for x in found]).encode()).hexdigest() if found else ""
                    counts = (sum([x[i] for x in found]) for i in range(3))
                    rows.append((digest, copies, *counts, len(every), spelled, times.astype(np.int32)))
                    links.append(own)
                    held += len(own)
                    if held >= block_links:
                        yield close(block, rows, links)
                        block, rows, links, held = block + 1, [], [], 0
        if rows:
            yield close(block, rows, links)

    return texts.select("digest", "text", "copies").mapInPandas(align, TEXT_ROWS)


def link_measures(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``texts`` with ``n_best`` and ``count_sum`` from ``counts(of_block, at, docs, best)``."""

    def measure(rows: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        counted = counted.sort_values("at")
        docs, best = counted["docs"].to_numpy(), counted["best"].to_numpy()
        at = list(zip(rows["links"], rows["times"]))
        return rows.drop(columns=["block", "links", "times"]).assign(
            n_best=[int(t[best[x]].sum()) for x, t in at], count_sum=[int((docs[x] * t).sum()) for x, t in at]
        )

    kept = ["digest", "copies", *MEASURES[:4], "groups_sha256"]
    own = texts.select("block", *kept, "links", "times")
    schema = "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return own.groupBy("block").cogroup(counts.groupBy("of_block")).applyInPandas(measure, schema)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, block_links: int = BLOCK_LINKS) -> tuple[DataFrame, DataFrame]:
    """Measures of every document, and ``(a, b, docs)``: in how many documents two ids are linked.

    Token ids are linked where their bytes overlap, and tokens form groups between
    the byte offsets where tokens of both sides end. Per row of
    ``docs(doc_id, text)``: numbers of tokens, groups and links; ``n_best``, links
    whose pair is the most frequent one of its first id; ``count_sum`` over links;
    and a hash of the groups. Texts that are null or empty, or that the tokens do
    not spell out, have no tokens: zeros and an empty hash. Repeated rows count
    and are returned each for itself; other columns are ignored.
    """
    digest = F.sha2("text", 256)
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(aligned_texts(texts.select(digest.alias("digest"), "text", "copies"), byte_vocabulary, piece_model, block_links))
    seen = aligned.where("digest is null").select("block", F.posexplode(F.arrays_zip("pairs", "weights")).alias("at", "pair"))
    seen = seen.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.weights").alias("weight"))
    a = F.shiftright("pair", 32)
    totals = seen.groupBy("pair").agg(F.sum("weight").alias("docs")).withColumn("a", a)
    most = F.max("docs").over(Window.partitionBy("a"))
    totals = stored(totals.select("pair", "docs", (F.col("docs") == most).alias("best")))
    counts = seen.join(totals, "pair").select(F.col("block").alias("of_block"), "at", "docs", "best")
    measured = stored(link_measures(aligned.where("digest is not null"), counts))

    rows = docs.where("text <> ''").select("doc_id", digest.alias("digest"))
    often = F.col("copies") > F.lit(SHARE) * (measured.agg(F.sum("copies")).first()[0] or 0)
    common = F.broadcast(measured.where(often))
    rest = rows.join(common.select("digest"), "digest", "left_anti").join(measured.where(~often), "digest")
    bare = docs.where("text is null or text = ''").select("doc_id")
    placed = rows.join(common, "digest").unionByName(rest).unionByName(bare, allowMissingColumns=True)
    measures = placed.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES],
                             F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    pairs = totals.select(a.cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "docs")
    return measures, pairs


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document."""
    vocabularies = Path(os.environ["TOKENIZER_DIR"])
    byte_vocabulary = (vocabularies / "byte_bpe_50k.json").read_text(encoding="utf-8")
    piece_model = (vocabularies / "piece_bpe_32k.model").read_bytes()
    return align_tokenizers(table(spark, folder, "documents"), byte_vocabulary, piece_model)[0]
