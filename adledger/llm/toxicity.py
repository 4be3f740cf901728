"""Toxicity scores of texts whose insults may be disguised.

Words written with look-alike signs, stretched letters or spaces between letters
are decoded by the Viterbi algorithm under a character language model counted
over the whole corpus. The restored words are then scored by their log odds of
standing in toxic texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Set
from functools import lru_cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.language import held_out
from adledger.llm.storage import stored, table

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "(": "c", "€": "e",
}
SIGNS = re.escape("".join(LOOKALIKES))
LETTER = r"[^\W\d_]"
#: Single letters or signs with up to three separators between them, or a word with a sign anywhere, or a letter three times.
NOISY = re.compile(
    rf"(?<!\w)(?:[{SIGNS}]|{LETTER})(?:[ ._-]{{1,3}}(?:[{SIGNS}]|{LETTER})){{2,}}(?!\w)"
    rf"|(?<!\w)(?=[{SIGNS}]*{LETTER}){LETTER}*+[{SIGNS}](?:{LETTER}|[{SIGNS}])*|(?<!{LETTER}){LETTER}*({LETTER})\1\1+(?:{LETTER}|[{SIGNS}])*"
)
#: A word may be broken into this many pieces.
PIECES = 4
WORD = re.compile(rf"{LETTER}+")
#: Symbols of the language model: word edge, a to z, any other letter.
SYMBOLS = 28
SIGN_COST = 1.0
#: A sign that stands for nothing must cost more than a likely letter.
NOISE_COST = 6.0
REPEAT_COST = 0.5
SPACE_COST = 2.0
#: Labelled texts per label that word odds are learned from, at most.
FIT_ROWS = 10_000
#: They are chosen in this many groups by hash, so that no task ranks all texts of a label.
FIT_GROUPS = 64


def symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of symbol trigrams over every text of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = np.frombuffer(f"  {text or ''} ".lower().encode("utf-32-le", "replace"), dtype="<u4")
                s = np.where((codes >= 97) & (codes <= 122), codes - 96, np.where(codes >= 192, 27, 0)).astype(np.int64)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        yield pd.DataFrame({"gram": np.arange(SYMBOLS**3), "n": total})

    found = docs.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**3)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a symbol after two others, smoothed by that after one."""
    after_one = counts.sum(axis=0) + 0.5
    after_one /= after_one.sum(axis=1, keepdims=True)
    smooth = counts + 5 * after_one[None]
    return -np.log(smooth / smooth.sum(axis=2, keepdims=True))


def arcs(span: str) -> list[list[tuple[str, float]]]:
    """The lattice of a noisy span: per step, the strings it may stand for and their costs."""
    steps = []
    for run in re.finditer(r"(.)\1*", span, re.S):
        char, times = run.group(1), len(run.group())
        if char in " ._-":
            steps.append([("", 0.0), (" ", SPACE_COST)])
            continue
        letters = [(c, SIGN_COST) for c in LOOKALIKES[char]] + [("", NOISE_COST)] if char in LOOKALIKES else [(char, 0.0)]
        doubled = [(c * 2, cost + (REPEAT_COST if times > 2 else 0)) for c, cost in letters if c] if times > 1 else []
        single = [(c, cost + (REPEAT_COST if times > 1 else 0)) for c, cost in letters]
        steps.append(single + doubled)
    return steps


def decode(span: str, costs: np.ndarray) -> str:
    """The likeliest text behind a noisy span (Viterbi over the last two letters)."""

    def walk(state: tuple[int, int], letters: str) -> tuple[tuple[int, int], float]:
        cost = 0.0
        for c in letters:
            s = symbol(c)
            cost += costs[state[0], state[1], s]
            state = (state[1], s)
        return state, cost

    best = {(0, 0): (0.0, None)}
    for step in [*arcs(span), [(" ", 0.0)]]:
        reached: dict = {}
        for state, (cost, path) in best.items():
            for letters, channel in step:
                after, more = walk(state, letters)
                total = cost + channel + more
                if after not in reached or total < reached[after][0]:
                    reached[after] = (total, (path, letters))
        best = reached
    path, letters = min(best.values(), key=lambda x: x[0])[1], []
    while path:
        path, piece = path
        letters.append(piece)
    return "".join(reversed(letters)).strip()


def restored_words(text: str | None, decoder) -> list[str]:
    """Words of a whole text in lower case, with noisy spans decoded beside their plain reading."""
    text = (text or "").lower()
    words = WORD.findall(text)
    for span in NOISY.finditer(text):
        words.extend(decoder(span.group()).split())
    return words


def joined_words(text: str | None, wanted: Set[str], decoder) -> set[str]:
    """Those of the ``wanted`` words that stand in a text in pieces, where the whole word is the likelier reading."""
    text = (text or "").lower()
    words = WORD.findall(text)
    joined = words
    found = set()
    for n in range(1, PIECES):
        joined = list(map(add, joined, words[n:]))
        for word in wanted & set(joined):
            spans = re.finditer(r"(?<!\w)" + r"[ ._-]{0,3}".join(word) + r"(?!\w)", text)
            if any(decoder(span.group()) == word for span in spans):
                found.add(word)
    return found


def cached_decoder(costs: np.ndarray):
    return lru_cache(maxsize=1 << 16)(lambda span: decode(span, costs))


def chosen_texts(hashed: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """At most ``fit_rows`` distinct ``(toxic, h)`` per label, by the order of the hashes ``h``."""
    turn = F.row_number().over(Window.partitionBy("toxic", F.pmod("h", F.lit(FIT_GROUPS))).orderBy("h"))
    return stored(hashed.select("toxic", "h").distinct().withColumn("turn", turn).where(F.col("turn") <= max(1, fit_rows // FIT_GROUPS)).drop("turn"))


def word_odds(labelled: DataFrame, costs: np.ndarray, fit_rows: int = FIT_ROWS) -> tuple[float, float, dict[str, float]]:
    """Log odds of a text without telling words, of any text, and what each telling word adds to the latter.

    Learned from at most ``fit_rows`` texts per label of ``labelled(text, toxic)``.
    Near copies count once: texts are grouped by the smallest hash of their
    five-word shingles. A word tells if its share of toxic texts is higher than
    chance explains, given the number of words tried.
    """
    hashed = labelled.where("toxic in (0, 1) and text is not null").select("text", "toxic", F.xxhash64("text").alias("h"))
    chosen = chosen_texts(hashed, fit_rows)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = cached_decoder(costs)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = restored_words(text, decoder)
                hashes = [zlib.crc32(" ".join(found[i : i + 5]).encode()) for i in range(max(1, len(found) - 4))]
                yield pd.DataFrame({"toxic": [toxic], "sketch": [min(hashes)], "words": [sorted(set(found))]})

    sample = hashed.join(F.broadcast(chosen), ["toxic", "h"]).select("text", "toxic")
    texts = stored(sample.mapInPandas(words, "toxic int, sketch long, words array<string>"))
    once = stored(texts.groupBy("sketch", "toxic").agg(F.min("words").alias("words")))
    totals = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return (4.0 if bad else -4.0), 0.0, {}
    counted = stored(once.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    share, vocabulary = bad / (bad + good), max(counted.count(), 2)
    expected = F.col("n") * share
    clean = F.col("n") - F.col("t")
    gain = 2 * (F.col("t") * F.log(F.col("t") / expected) + F.when(clean > 0, clean * F.log(clean / (F.col("n") - expected))).otherwise(0))
    odds = F.log((F.col("t") + 0.5) / (bad + 1)) - F.log((clean + 0.5) / (good + 1))
    telling = counted.where(F.col("t") > expected).where((gain > 2 * math.log(vocabulary)) & (odds > math.log(4)))
    added = {r["word"]: r["odds"] for r in telling.select("word", odds.alias("odds")).collect()}
    without = {r["toxic"]: r["count"] for r in once.where(~F.arrays_overlap("words", F.array(*map(F.lit, added)).cast("array<string>"))).groupBy("toxic").count().collect()}
    return math.log((without.get(1, 0) + 0.5) / (without.get(0, 0) + 0.5)), math.log(bad / good), added


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), learned from ``labelled(text, toxic)``.

    Null and empty texts get the score of a text without telling words. Labels
    other than 0 and 1 are left out; with one kind of label only, every text gets
    that label's side. Whole texts are scored.
    """
    costs = letter_costs(trigram_counts(docs))
    without, prior, added = word_odds(labelled, costs)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        decoder = cached_decoder(costs)
        told = [set(restored_words(t, decoder)) & added.keys() | joined_words(t, added.keys(), decoder) for t in texts]
        sums = [prior + sum(added[w] for w in words) if words else without for words in told]
        return pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype=float)

    return docs.withColumn("toxicity", score("text"))


def with_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a score learned from the labels of the folder, but for the documents held out.

    Labels meet hashes of texts, and only the texts chosen to learn from are fetched.
    """
    labels = table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("h"))
    chosen = chosen_texts(texts.select("doc_id", "h").join(labels, "doc_id").where("toxic in (0, 1)"))
    # At most FIT_ROWS rows per label.
    learn = texts.join(F.broadcast(chosen), "h").groupBy("toxic", "h").agg(F.first("text").alias("text"))
    return toxicity(docs, stored(learn.select("text", "toxic")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(spark, docs, folder)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
