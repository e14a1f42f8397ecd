"""Grading how toxic texts are, by ordinal regression on sparse word features.

A text's features are its words and their beginnings, so that inflected forms
count together. One set of weights gives a text its score; ordered thresholds
on that score part the grades (a cumulative-link model).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import add_column, stored

#: Hash space of the features.
SPACE = 1 << 22
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Words whose features a task remembers.
_REMEMBERED = 1 << 19

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a word in lower case: itself and its beginnings."""
    parts = [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(x.encode("utf-8", "replace")) % SPACE for x in parts]


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature, and the increasing ``thresholds`` between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def exceed(self, score: float) -> np.ndarray:
        """The chance that a text of this score exceeds each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def _fit_thresholds(values: np.ndarray, grades: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likeliest, by gradient steps of adapted length."""
    count, width = values.shape
    top = int(grades.max())
    share = np.array([np.clip((grades <= k).mean(), 1e-3, 1 - 1e-3) for k in range(top)])
    start = np.log(share / (1 - share))
    # Thresholds are a first value and positive gaps.
    params = np.concatenate((np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(count)
    for step in range(1, steps + 1):
        gaps = np.exp(params[width + 1:])
        limits = np.concatenate(([-np.inf], params[width] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = (values @ params[:width].astype(np.float32)).astype(np.float64)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - limits[None], -500, 500)))
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        slope = below * (1 - below)
        upper, lower = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        by_limit = np.bincount(grades, lower, top + 1)[1:] - np.bincount(grades, upper, top + 1)[:-1]
        later = np.cumsum(by_limit[::-1])[::-1]
        grad = np.concatenate(((upper - lower).astype(np.float32) @ values / count + penalty * params[:width], later[:1] / count, gaps * later[1:] / count))
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        params = params - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return params[:width], params[width] + np.concatenate(([0.0], np.cumsum(np.exp(params[width + 1:]))))


def fit_severity(owner: np.ndarray, features: np.ndarray, counts: np.ndarray, grades: np.ndarray, degrees: int = 1,
                 most_features: int = 1000, penalty: float = 1e-4, steps: int = 300) -> SeverityModel:
    """Fit a model to texts of whole grades from 0 up.

    ``owner``, ``features`` and ``counts`` say how often each text has each
    feature. Only the ``most_features`` features that part grade 0 from the
    rest most surely are used. With ``degrees`` over 1, labels that only tell
    toxic texts (grade 1) from others are refined first: toxic texts are parted
    into that many grades of equal size by how often such features occur.
    """
    names, place = np.unique(features, return_inverse=True)
    toxic = grades > 0
    with_, without = (np.bincount(place[x], minlength=len(names)) for x in (toxic[owner], ~toxic[owner]))
    rate = (with_ + without) / len(grades)
    expected = rate * toxic.sum()
    surprise = (with_ - expected) / np.sqrt(np.maximum(expected * (1 - rate), 1e-9))
    sure = np.flatnonzero(np.abs(surprise) > 4)
    chosen = sure[np.argsort(-np.abs(surprise[sure]), kind="stable")[:most_features]]
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    values = np.zeros((len(grades), len(chosen)), np.float32)
    used = column[place] >= 0
    values[owner[used], column[place[used]]] = np.log1p(counts[used])
    if degrees > 1:
        often = np.expm1(values) @ (surprise[chosen] > 0)
        parts = np.quantile(often[toxic], np.arange(1, degrees) / degrees)
        _, grades = np.unique(np.where(toxic, 1 + (often[:, None] > parts).sum(axis=1), 0), return_inverse=True)
    weights, thresholds = _fit_thresholds(values, grades, penalty, steps)
    return SeverityModel(dict(zip(names[chosen].tolist(), weights.tolist())), thresholds)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, counts = [], []
        for text in batch.column("text").to_pylist():
            found: Counter[int] = Counter()
            for word, n in Counter(_WORD.findall(text.lower())).items():
                for feature in word_features(word):
                    found[feature] += n
            names.append(list(found))
            counts.append(list(found.values()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), batch.column("place"), pa.array(names, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], names=["grade", "place", "names", "counts"])


def learn_severity(docs: DataFrame, labels: DataFrame, key_col: str, grade_col: str, text_col: str = "text",
                   degrees: int = 1, texts_per_grade: int = 3000, most_grades: int = 10) -> SeverityModel | None:
    """Fit a model to labelled texts; None unless there are texts of grade 0 and of a higher one.

    ``labels`` gives the grade of documents by ``key_col``, a whole number from
    0 to ``most_grades`` - 1. About ``texts_per_grade`` whole texts of each are
    used, chosen by a hash of the key. The choice is made on keys alone, so only
    chosen texts are shuffled and only their features reach the driver. Labels
    without a text or with another grade are left out; of several labels for one
    key the highest counts, of several texts the first in order. ``degrees``
    refines labels of 0 and 1, see :func:`fit_severity`.
    """
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    graded = labels.select(F.col(key_col).alias("key"), F.col(grade_col).cast("int").alias("grade")) \
        .where(f"grade BETWEEN 0 AND {most_grades - 1}").groupBy("key").agg(F.max("grade").alias("grade"))
    usable = stored(graded.join(texts.select("key").distinct(), "key"), "graded")
    counts = {x["grade"]: x["count"] for x in usable.groupBy("grade").count().collect()}
    if len(counts) < 2 or 0 not in counts:
        return None
    share = F.create_map(*(F.lit(x) for grade, n in counts.items() for x in (grade, texts_per_grade / n)))
    place = F.xxhash64("key")
    # Some texts_per_grade keys for each of at most most_grades grades, whatever the size of the corpus.
    chosen = usable.where(F.pmod(place, F.lit(1 << 20)) / (1 << 20) < share[F.col("grade")])
    whole = texts.join(F.broadcast(chosen), "key").groupBy("key", "grade").agg(F.min("text").alias("text"))
    sample = whole.select("grade", place.alias("place"), "text") \
        .mapInArrow(_features_of, "grade int, place long, names array<int>, counts array<int>").toArrow().sort_by([("grade", "ascending"), ("place", "ascending")])
    grades = sample.column("grade").to_numpy()
    if not (grades == 0).any() or not grades.any():
        return None
    names, counts = (sample.column(x).combine_chunks() for x in ("names", "counts"))
    owner = np.repeat(np.arange(len(grades)), names.value_lengths().to_numpy())
    _, dense = np.unique(grades, return_inverse=True)
    return fit_severity(owner, names.flatten().to_numpy(), counts.flatten().to_numpy(), dense, degrees)


def _grade(model: SeverityModel | None, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            chances = []
            for text in batch.column(text_col).to_pylist():
                found: Counter[int] = Counter()
                for word in _WORD.findall((text or "").lower()) if model else ():
                    features = known.get(word)
                    if features is None:
                        if len(known) >= _REMEMBERED:
                            known.clear()
                        features = known[word] = tuple(x for x in word_features(word) if x in model.weights)
                    if features:
                        found.update(features)
                chances.append(model.exceed(sum(model.weights[x] * np.log1p(n) for x, n in found.items())) if model else np.zeros(1))
            yield pa.StructArray.from_arrays([
                pa.array([float(x.sum()) for x in chances], pa.float64()), pa.array([int((x > 0.5).sum()) for x in chances], pa.int32()),
                pa.array([float(x[0]) for x in chances], pa.float64()),
            ], names=["severity", "grade", "chance"])

    return run


def grade_texts(docs: DataFrame, model: SeverityModel | None, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """Grade each whole text.

    Adds ``out_col`` (replacing a column of that name) with ``severity`` (the
    expected grade), ``grade`` (the median one) and ``chance`` (of any grade
    over 0); rows and other columns stay as they are. A null or empty text is
    scored as one without any telling word; without a model all are 0.
    """
    return add_column(docs, out_col, "struct<severity:double,grade:int,chance:double>", _grade(model, text_col))
