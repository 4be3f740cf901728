"""Language identification by a sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams. The model is trained by
follow-the-regularised-leader with elastic-net penalties, and a temperature fitted
on texts set aside calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

FEATURES = 1 << 15
LONGEST_GRAM = 3
#: Labelled texts per language that the model is fitted on; document frequencies use all of them.
FIT_ROWS = 1000
#: Texts are first ranked within this many groups per language. Each passes on four times its
#: share of the fitted ones, so no task ranks all texts of a language.
FIT_GROUPS = 100
UNKNOWN = "und"
CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the whole text."""
    total = np.zeros(FEATURES, dtype=np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at : at + CHUNK + LONGEST_GRAM - 1].encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
        mixed = np.zeros(len(codes), dtype=np.uint64)
        for size in range(1, LONGEST_GRAM + 1):
            if len(codes) < size:
                break
            mixed = mixed[: len(codes) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] + np.uint64(size)
            slots = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 15)
            total += np.bincount(slots[:CHUNK].astype(np.int64), minlength=FEATURES)
    return total


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a text; the weights have length one."""
    counts = gram_counts(text)
    slots = np.nonzero(counts)[0]
    values = (1 + np.log(counts[slots])) * idf[slots]
    return slots, values / max(float(np.sqrt((values**2).sum())), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (slots by classes) by follow-the-regularised-leader, in the order of the rows."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def current(slots: np.ndarray | slice) -> np.ndarray:
        zs = z[slots]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[slots])) / alpha + l2))

    for _ in range(epochs):
        for slots, values, label in rows:
            w = current(slots)
            error = softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error[None, :]
            grown = n[slots] + g * g
            z[slots] += g - (np.sqrt(grown) - np.sqrt(n[slots])) / alpha * w
            n[slots] = grown
    return current(slice(None))


def fit_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``labelled(text, lang)``; rows with a null in either are left out.

    Document frequencies come from all rows, the weights from at most
    ``fit_rows`` rows per language, chosen by a hash of the text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                total += gram_counts(text) > 0
        yield pd.DataFrame({"slot": np.arange(-1, FEATURES), "n": np.concatenate(([texts], total))})

    # One number per slot, whatever the size of the corpus.
    counted = labelled.select("text").mapInPandas(frequencies, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(FEATURES + 1)
    seen[counted["slot"].to_numpy() + 1] = counted["n"].to_numpy()
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [tf_idf(t, idf) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "h": batch["h"], "slots": [p[0] for p in pairs], "weights": [p[1] for p in pairs]})

    hashed = labelled.withColumn("h", F.xxhash64("text"))
    turn = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy("h"))
    grouped = hashed.select("lang", "h").distinct().withColumn("turn", turn(F.pmod("h", F.lit(FIT_GROUPS))))
    ahead = grouped.where(F.col("turn") <= max(1, 4 * fit_rows // FIT_GROUPS))
    chosen = stored(ahead.withColumn("turn", turn()).where(F.col("turn") <= fit_rows).select("lang", "h"))
    sample = hashed.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"])
    rows = sample.mapInPandas(features, "lang string, h long, slots array<int>, weights array<float>").toArrow().to_pylist()
    languages = sorted({r["lang"] for r in rows})
    rows = [(np.array(r["slots"]), np.array(r["weights"]), languages.index(r["lang"])) for r in sorted(rows, key=lambda r: (r["h"], r["lang"]))]
    if not rows:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)
    aside = rows[::5] if len(rows) >= 50 else rows
    weights = train_ftrl([r for i, r in enumerate(rows) if i % 5 or len(rows) < 50], len(languages))
    logits, labels = np.stack([v @ weights[s] for s, v, _ in aside]), np.array([label for *_, label in aside])
    losses = {t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 10, 60)}
    return LanguageModel(languages, idf, weights.astype(np.float32), float(min(losses, key=losses.get)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability.

    A text that is null or has no letter, and any text under a model that has
    seen no language, gets ``und`` with score 0. Whole texts are read.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if text is None or not model.languages or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0))
                continue
            slots, values = tf_idf(text, model.idf)
            p = softmax(values @ model.weights[slots] / model.temperature)
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("prediction", predict("text")).select(*docs.columns, "prediction.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four in five of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
