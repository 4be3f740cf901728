"""Pack tokenized documents into fixed-length sequences by concatenating and cutting.

The first pass tokenizes and writes each partition with running token positions.
A prefix sum over the partitions' totals turns those into global positions, and
the second pass cuts every document where a sequence ends.
"""

from __future__ import annotations

import gc
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Characters of words that a worker remembers, and of texts that it encodes at once.
REMEMBERED = 1 << 21
AT_ONCE = 1 << 18
#: Words that the tokenizer is given at once; it needs about a kilobyte for each.
WORDS_AT_ONCE = 1 << 12
#: Documents that are cut at once.
DOCUMENTS_AT_ONCE = 256
STOPS = ",.;:!?"
VOCABULARY = "word_bpe_49k.json"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class WordEncoder:
    """Token ids of whole texts, with each word encoded once.

    This is exact where a tokenizer drops white space and keeps letters apart from
    the stops that follow them. Other tokenizers are given whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        blank, apart, word, stop, capital = self.encode([" \n", "ab, cd", "ab", ",", "Ab"])
        self.by_word = not blank and apart == word + stop + self.encode(["cd"])[0]
        self.any_case = capital == word
        # Ids as bytes take half the room of tuples and are joined faster.
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}
        self.held = 0

    def encode(self, texts: list[str]) -> list[tuple[int, ...]]:
        return [tuple(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def split(self, word: str) -> tuple[str, str]:
        """A word without the stops at its end, and these."""
        bare = word.rstrip(STOPS)
        # In lower case, some letters end in a mark that goes with the stops.
        if not bare[-1:].lower()[-1:].isalnum():
            bare = word
        return bare.lower() if self.any_case and bare.isascii() else bare, word[len(bare):]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, dtype=np.int32) for ids in self.encode(texts)]
        if self.held > REMEMBERED:
            self.words, self.parts, self.held = {"": b""}, {"": b""}, 0
        cut = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts]
        # None of these refer to each other, so looking for cycles among them is in vain.
        gc.disable()
        new = {word: self.split(word) for word in set().union(*cut).difference(self.words)}
        parts = list(set(chain.from_iterable(new.values())).difference(self.parts))
        for first in range(0, len(parts), WORDS_AT_ONCE):
            some = parts[first : first + WORDS_AT_ONCE]
            self.parts.update((part, array("i", ids).tobytes()) for part, ids in zip(some, self.encode(some)))
        for word, (bare, stops) in new.items():
            self.words[word] = self.parts[bare] + self.parts[stops]
            self.held += len(word)
        gc.enable()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in cut]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary)


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``(part, at, doc_id, ids)``: token ids of whole texts with their position within the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            # Texts are encoded together up to a number of characters, a longer one alone.
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            groups = np.cumsum(sizes, dtype=np.int64) // AT_ONCE
            firsts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            for first, last in zip(firsts, firsts[1:] + [len(groups)]):
                some = batch.slice(first, last - first)
                ids = [np.append(x, np.int32(end_id)) for x in encoder.ids([text or "" for text in some.column("text").to_pylist()])]
                ends = np.cumsum([0] + [len(x) for x in ids])
                columns = [np.full(len(ids), part, dtype=np.int32), at + ends[:-1], some.column("doc_id"), id_lists(ends, np.concatenate(ids))]
                at += int(ends[-1])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "at", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "part int, at long, doc_id long, ids array<int>")


def id_lists(ends: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``ids``, each from one of ``ends`` to the next."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their place in sequences of ``sequence_tokens`` ids.

    ``vocabulary`` is the text of a tokenizer file. Every id lies in exactly one
    piece, and only the last sequence may be short. Null and empty texts are the
    end id alone; repeated rows are packed each for itself, null ids included.
    Other columns are ignored, and an empty table gives no piece.
    """
    tokens = stored(tokenized(docs, vocabulary, end_id))
    totals = tokens.groupBy("part").agg(F.max(F.col("at") + F.size("ids")).alias("total"))
    # One row per input partition.
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    bases = stored(totals.select("part", before.alias("base")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(first, DOCUMENTS_AT_ONCE)
                # Pieces follow each other as their documents do, so the ids stay where they are.
                ids, sizes = some.column("ids").flatten().to_numpy(), pc.list_value_length(some.column("ids"))
                rows, at = [], 0
                for doc_id, begin, size in zip(some.column("doc_id").to_pylist(), some.column("begin").to_pylist(), sizes.to_pylist()):
                    start = 0
                    while start < size:
                        sequence, offset = divmod(begin + start, sequence_tokens)
                        length = min(size - start, sequence_tokens - offset)
                        crc = zlib.crc32(ids[at : at + length].astype("<u4", copy=False))
                        rows.append((doc_id, start, length, crc, size, sequence, offset))
                        start, at = start + length, at + length
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                ends = np.cumsum([0] + [row[2] for row in rows])
                yield pa.RecordBatch.from_arrays([*columns, id_lists(ends, ids)], names=[c.split()[0] for c in PIECES.split(", ")])

    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("at")).alias("begin"), "ids")
    return placed.mapInArrow(cut, PIECES)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    return pack_documents(table(spark, folder, "documents"), read_vocabulary()).drop("ids")
