"""Text quality scores from document statistics by kernel ridge regression.

Random Fourier features of the statistics approximate a Gaussian kernel, so the
ridge regression has a fixed number of weights. Every partition adds up its part of
the normal equations, and only their sum leaves Spark. An isotonic curve fitted on
texts set aside turns the regression's output into a probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

WAVES = 256
SEED = 5
RIDGE = 1e-3
#: Regression outputs are counted in steps between -0.5 and 1.5 for the calibration.
STEPS = 400
LOW, HIGH = -0.5, 1.5
LOWER, UPPER, DIGIT, SPACE, STOP, SIGN = range(6)
STATISTICS = 14


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every character of the basic plane, by its Unicode category."""
    kinds = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Cc": SPACE, "Zl": SPACE, "Zp": SPACE}
    found = np.full(1 << 16, SIGN, dtype=np.uint8)
    for code in range(1 << 16):
        category = unicodedata.category(chr(code))
        found[code] = kinds.get(category, LOWER if category[0] in "LM" else SIGN)
    found[[ord(c) for c in ".,;:?!'\"()-"]] = STOP
    return found


def statistics(text: str | None) -> np.ndarray:
    """Lengths, shares of kinds of characters, and repetition in a whole text; zeros for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    kinds = character_kinds()[np.minimum(codes, 0xFFFF)]
    n = np.bincount(kinds, minlength=6)
    letters, size = max(n[LOWER] + n[UPPER], 1), len(codes)
    lines = [x for x in text.split("\n") if x.strip()]
    ends = kinds[1:] != kinds[:-1]
    return np.array([
        np.log1p(size), np.log1p(len(words)), size / len(words) / 10, n[UPPER] / letters, n[DIGIT] / size, n[SPACE] / size,
        n[STOP] / len(words), n[SIGN] / len(words), text.count("!") / len(words), np.log1p(len(set(words))) / np.log1p(len(words)),
        len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)), ends.sum() / size, (codes[1:] == codes[:-1]).sum() / size,
    ])


@dataclass(frozen=True)
class QualityModel:
    """Scales of the statistics, waves of the kernel, ridge weights, and the calibrating curve."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def waves(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, with a constant one."""
        scaled = np.clip((rows - self.means) / self.scales, -8, 8)
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.frequencies + self.phases), np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.waves(rows) @ self.weights, self.outputs, self.chances)


def isotonic(good: np.ndarray, every: np.ndarray) -> np.ndarray:
    """The rising shares nearest to ``good / every``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for g, n in zip(good, every):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, statistics)``."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return docs.select("doc_id", of("text").alias("statistics"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.zeros((0, STATISTICS))


def fit_quality(labelled: DataFrame, aside: Column, waves: int = WAVES, ridge: float = RIDGE, seed: int = SEED) -> QualityModel:
    """Learn from all rows of ``labelled(statistics, quality)``; those marked by ``aside`` calibrate the scores.

    Labels other than 0 and 1 are left out. Without rows to calibrate on, the
    outputs themselves are the scores, and without any labels all scores are one half.
    """
    labelled = stored(labelled.where("quality in (0, 1)").select("statistics", F.col("quality").cast("double").alias("quality"), F.coalesce(aside, F.lit(False)).alias("aside")))
    at = [F.get("statistics", F.lit(i)) for i in range(STATISTICS)]
    moments = labelled.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((STATISTICS, 1)), np.zeros(1), np.array([0, 0.5]), np.array([0, 1]), np.array([0, 1]))
    draw = np.random.default_rng(seed)
    # The kernel's width is the typical distance between two scaled rows.
    frequencies = draw.normal(size=(STATISTICS, waves)) / np.sqrt(STATISTICS)
    scales = np.array(moments[STATISTICS:])
    model = QualityModel(np.array(moments[:STATISTICS]), np.where(scales > 1e-9, scales, 1.0), frequencies,
                         draw.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.array([0, 1]), np.array([0, 1]))
    upper = np.triu_indices(waves + 2)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 2, waves + 2))
        for batch in batches:
            rows = np.hstack([model.waves(matrix(batch["statistics"])), batch[["quality"]].to_numpy()])
            total += rows.T @ rows
        yield pd.DataFrame({"slot": np.arange(len(upper[0])), "value": total[upper]})

    # As many sums as the model has pairs of weights, whatever the number of texts.
    sums = labelled.where("not aside").mapInPandas(equations, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((waves + 2, waves + 2))
    slots = sums["slot"].to_numpy()
    total[upper[0][slots], upper[1][slots]] = sums["value"].to_numpy()
    total = total + np.triu(total, 1).T
    rows = max(total[waves, waves], 1.0)
    weights = np.linalg.solve(total[:-1, :-1] + ridge * rows * np.eye(waves + 1), total[:-1, -1])

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.clip(model.waves(matrix(batch["statistics"])) @ weights, LOW, HIGH)
            yield pd.DataFrame({"step": ((out - LOW) / (HIGH - LOW) * (STEPS - 1)).round().astype(int), "quality": batch["quality"]})

    steps = labelled.where("aside").mapInPandas(outputs, "step int, quality double").groupBy("step").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
    curve = steps.orderBy("step").toPandas()
    values, chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    if len(curve) > 1:
        values = LOW + curve["step"].to_numpy() / (STEPS - 1) * (HIGH - LOW)
        share = curve["good"].sum() / curve["n"].sum()
        # One imagined text of average quality keeps steps with few texts from being certain.
        level = isotonic(curve["good"].to_numpy() + share, curve["n"].to_numpy() + 1.0)
        # A slight slope keeps the order of scores within a level.
        chances = 0.98 * level + 0.02 * np.clip(values, 0, 1)
    return QualityModel(model.means, model.scales, frequencies, model.phases, weights, values, chances)


def quality_scores(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described(doc_id, statistics)`` with ``score`` instead of the statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(matrix(rows)))

    return described.select("doc_id", score("statistics").alias("score"))


def kept_from_learning(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in three, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two in three.

    Each text is read once. Null and wordless texts are scored by their statistics,
    all zero. Repeated rows are scored each for itself, and of several labels of one
    id the least counts. Other columns are ignored.
    """
    described = stored(with_statistics(table(spark, folder, "documents")))
    labels = table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    learn = described.where(~kept_from_learning(F.col("doc_id"))).join(labels, "doc_id")
    model = fit_quality(learn, F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    return quality_scores(described, model).select(
        "doc_id", kept_from_learning(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
