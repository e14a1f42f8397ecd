"""Telling the language of a text from the short character runs it contains.

Two texts are alike to the degree that they share runs of one to three
characters. Likeness to a set of landmark texts stands for the whole kernel
(Nystrom's method), and one ridge regression per language is fitted on it. What
is learned folds into one weight per run and language, so a batch of texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import add_column

RUNS = 1 << 15
UNKNOWN = "und"
#: Texts scored by one matrix product.
_BATCH = 128
#: Characters turned into runs at once.
_CHUNK = 1 << 20

# ASCII characters that are not letters all count as a space.
_SPACED = np.arange(128, dtype=np.uint32)
_SPACED[[c for c in range(128) if not chr(c).isalpha()]] = 32


def present_runs(text: str) -> np.ndarray:
    """Which runs of one to three characters, by hash, occur in ``text``."""
    found = np.zeros(RUNS, bool)
    for low in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[max(0, low - 2):low + _CHUNK].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 128, _SPACED[np.minimum(codes, 127)], codes) * np.uint32(0x9E3779B1)
        run = codes
        for length in range(1, 4):
            found[(run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(17)] = True
            if len(run) < 2:
                break
            run = run[:-1] * np.uint32(0xC2B2AE3D) + codes[length:]
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each run for each language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Scores by text and language; a text of the language is near 1, others near 0."""
        size = np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
        return present.astype(np.float32) @ self.weights / size


def fit(present: np.ndarray, labels: list[str], landmarks: int = 300, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one language against the rest."""
    languages = sorted(set(labels))
    size = np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True))).astype(np.float32)
    chosen = np.linspace(0, len(present) - 1, min(landmarks, len(present))).astype(int)
    marks = present[chosen].astype(np.float32) / size[chosen]
    # Texts are widened to numbers a few at a time, which keeps the memory of the fit small.
    likeness = np.concatenate([present[i:i + _BATCH].astype(np.float32) @ marks.T for i in range(0, len(present), _BATCH)]) / size
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = likeness @ root
    truth = np.array(labels)[:, None] == np.array(languages)
    # Every language weighs the same, however many texts it has.
    weight = (truth / truth.sum(axis=0)).sum(axis=1, keepdims=True)
    fitted = np.linalg.solve(features.T @ (weight * features) + ridge * len(languages) / len(present) * np.eye(features.shape[1]), features.T @ (weight * truth))
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [np.packbits(present_runs(x)).tobytes() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(runs, pa.binary())], names=["lang", "runs"])


def learn_languages(labelled: DataFrame, key_col: str, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 500, most_languages: int = 200) -> LanguageModel | None:
    """Fit a model on a sample of labelled texts; None if there are none.

    About ``texts_per_language`` whole texts of each of the ``most_languages``
    most frequent languages are used, chosen by a hash of ``key_col``, and only
    the runs in them reach the driver. Null texts and labels are left out.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = usable.groupBy(F.col(lang_col).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for c in counts for x in (c["lang"], texts_per_language / c["count"])))
    chance = F.pmod(F.xxhash64(key_col), F.lit(1 << 20)) / (1 << 20)
    chosen = usable.where(chance < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = chosen.mapInArrow(_runs_of, "lang string, runs binary").orderBy("lang", "runs").collect()
    if not sample:
        return None
    return fit(np.unpackbits(np.frombuffer(b"".join(bytes(x.runs) for x in sample), np.uint8).reshape(len(sample), -1), axis=1).astype(bool), [x.lang for x in sample])


def _predict(model: LanguageModel | None, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for low in range(0, len(batch), _BATCH):
                texts = [x or "" for x in batch.column(text_col).slice(low, _BATCH).to_pylist()]
                readable = [bool(model) and any(map(str.isalpha, x)) for x in texts]
                if any(readable):
                    result = model.score(np.stack([present_runs(x) for x in texts]))
                    names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(result.argmax(axis=1), readable)]
                    scores += np.where(readable, np.clip(result.max(axis=1), 0, 1), 0.0).tolist()
                else:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", out_col: str = "predicted") -> DataFrame:
    """The likeliest learned language of each whole text.

    Adds ``out_col`` (replacing a column of that name) with ``lang`` and
    ``score`` from 0 to 1; rows and other columns stay as they are. A null
    text, or one without a letter, is ``und`` with score 0, as is everything
    without a model.
    """
    return add_column(docs, out_col, "struct<lang:string,score:double>", _predict(model, text_col))
