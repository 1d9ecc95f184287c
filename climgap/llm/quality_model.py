"""Grade texts with an ordinal regression on hashed character sequences.

Each text has one score, the sum of the weights of its features, and ordered thresholds
cut the scores into grades: the chance of a grade above ``k`` is the logistic function of
the score less threshold ``k``. All grades thus share the same weights. Features are the
runs of four bytes, hashed, with how often the text holds each, and how much it repeats its
words.

A few runs may tell a grade, such as the stem of an insult, among thousands that don't. So
each run counts as much as its frequency differs between neighbouring grades beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 18
REPEAT_STEPS = 20
N_FEATURES = (1 << HASH_BITS) + REPEAT_STEPS + 1
# Labelled texts that the model is fitted on.
TRAINING_ROWS = 5_000
# Standard errors that the largest of so many differences reaches by chance.
CHANCE_DIFFERENCE = 5
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's hashed features and their values; the last one tells how varied its words are.

    The values of the runs are their counts, scaled so that their squares add up to 1.
    """
    data = f" {text or ''} ".encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = (codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]) if len(codes) > 3 else codes[:0]
    hashed, counts = np.unique((runs.astype(np.uint64) * _SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.uint32), return_counts=True)
    words = data.split()
    varied = (1 << HASH_BITS) + REPEAT_STEPS * len(set(words)) // max(1, len(words))
    values = counts / max(1.0, np.sqrt(np.sum(counts ** 2.0)))
    return np.append(hashed, varied).astype(np.int32), np.append(values, 1).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """The chance of a grade above 0, above 1, and so on."""
        found, values = features(text)
        return _logistic(self.weights[found] @ values - self.thresholds)


def _telling(at: np.ndarray, row: np.ndarray, value: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How much each feature's mean differs between neighbouring grades beyond chance, in standard errors."""
    most, levels = np.zeros(N_FEATURES), np.unique(grades)
    for low, high in zip(levels, levels[1:]):
        sums = [np.bincount(at, value * (grades == g)[row], N_FEATURES) for g in (low, high)]
        squares = np.bincount(at, value ** 2 * np.isin(grades, (low, high))[row], N_FEATURES)
        n = [np.sum(grades == g) for g in (low, high)]
        spread = np.maximum(squares / sum(n) - (sum(sums) / sum(n)) ** 2, 0)
        error = np.sqrt(spread * (1 / n[0] + 1 / n[1]) + 1e-12)
        most = np.maximum(most, np.abs(sums[0] / n[0] - sums[1] / n[1]) / error)
    runs = most[:1 << HASH_BITS]
    # Few texts can't show large differences, so the clearest ones count there.
    out = np.maximum(most - min(CHANCE_DIFFERENCE, runs.max() / 2), 0)
    out[1 << HASH_BITS:] = 1
    return out.astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 100, shrink: float = 1e-3) -> GradeModel:
    """Maximum likelihood by gradient steps whose size adapts to each weight."""
    n, top = len(texts), int(grades.max())
    at, value = map(np.concatenate, zip(*texts))
    row = np.repeat(np.arange(n, dtype=np.int32), [len(found) for found, _ in texts])
    telling = _telling(at, row, value, grades)
    used = telling[at] > 0
    at, row, value = at[used], row[used], value[used] * telling[at[used]]
    weights = np.zeros(N_FEATURES, np.float32)
    shares = np.array([(np.sum(grades > k) + 0.5) / (n + 1) for k in range(top)])
    thresholds = np.log((1 - shares) / shares)
    seen_w, seen_t = np.full(N_FEATURES, 1e-8, np.float32), np.full(top, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, value * weights[at], n)
        upper = _logistic(np.append(thresholds, np.inf)[grades] - score)
        lower = _logistic(np.append(-np.inf, thresholds)[grades] - score)
        upper[grades == top], lower[grades == 0] = 1, 0
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(at, value * (low - up)[row], N_FEATURES) - shrink * weights
        slope_t = np.bincount(grades, up, top + 1)[:top] - np.bincount(grades, low, top + 1)[1:]
        seen_w += slope ** 2
        seen_t += slope_t ** 2
        weights += 0.5 * slope / np.sqrt(seen_w)
        thresholds = np.sort(thresholds + 0.3 * slope_t / np.sqrt(seen_t))
    return GradeModel((weights * telling).astype(np.float32), thresholds)


def grade_model(docs: DataFrame, ratings: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id",
                text: str = "text", grade: str = "grade") -> GradeModel | None:
    """Fit on ``rows`` rated texts at most, chosen by a hash of their key; None without any.

    ``ratings`` has a grade from 0 up for some keys; rows with a null are left out.
    """
    chosen = ratings.select(F.col(key).alias("_rated"), F.col(grade).cast("int").alias("_grade")).dropna().orderBy(
        F.xxhash64("_rated"), "_rated", "_grade").limit(rows)
    rated = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), F.col("_key") == F.col("_rated"))  # at most ``rows`` rows

    def extract(frames: Iterable[pd.DataFrame]):
        for frame in frames:
            found = [features(t) for t in frame["_text"]]
            yield pd.DataFrame({"grade": frame["_grade"], "found": [f.tobytes() for f, _ in found],
                                "value": [v.tobytes() for _, v in found]})

    def learn(frames: Iterable[pd.DataFrame]):
        texts = [(g, bytes(f), bytes(v)) for frame in frames for g, f, v in zip(frame["grade"], frame["found"], frame["value"])]
        if texts:
            texts.sort()  # the sum of the slopes shall not depend on task order
            model = fit([(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for _, f, v in texts], np.array([g for g, *_ in texts]))
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    # One task fits the model, and only its weights come to the driver.
    found = rated.select("_grade", "_text").mapInPandas(extract, "grade int, found binary, value binary").limit(rows).mapInPandas(
        learn, "weights binary, thresholds binary").first()
    return found and GradeModel(np.frombuffer(found["weights"], np.float32), np.frombuffer(found["thresholds"], np.float64))


def grade_of(text: str | Column, model: GradeModel | None) -> Column:
    """``expected_grade`` and ``top_chance`` (of the highest grade) of a text; both null without a model."""
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("top_chance"))

    @F.pandas_udf("expected_grade double, top_chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(t) for t in texts]
        return pd.DataFrame({"expected_grade": [float(a.sum()) for a in above],
                             "top_chance": [float(a[-1]) if len(a) else 1.0 for a in above]})

    return judge(F.col(text) if isinstance(text, str) else text)


def is_good(grade: Column, least: float) -> Column:
    """Whether a text is kept: its chance of the highest grade is ``least`` or more, or unknown."""
    return F.coalesce(grade["top_chance"] >= least, F.lit(True))


def graded(docs: DataFrame, model: GradeModel | None, least: float = 0.5, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``key, expected_grade, top_chance, kept`` of every row. Null texts are graded as empty ones."""
    return docs.select(F.col(key), grade_of(text, model).alias("_grade")).select(
        key, "_grade.expected_grade", "_grade.top_chance", is_good(F.col("_grade"), least).alias("kept"))


def good_documents(docs: DataFrame, model: GradeModel | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns."""
    return docs.where(is_good(grade_of(text, model), least))


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for poor texts, 1 for good but toxic ones, 2 for the rest."""
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) > 0
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality").isNotNull(), F.when(
        toxic, 1).otherwise(2)).alias("grade"))
