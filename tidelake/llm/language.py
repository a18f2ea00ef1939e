"""Language identification by the nearest centroid of hashed byte n-grams.

A document becomes a normalised TF-IDF vector of its three-byte sequences. Each
language has several centroids, clustered from a bounded sample of labelled
documents. The language of the centroid with the largest cosine is the prediction;
a document that is far from all centroids is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import map_texts, text_bytes

BITS = 12
SIZE = 1 << BITS
ROWS = 256  # documents counted at once
FEWEST = 20  # documents expected in the sample of a language that has more
LETTER = regex.compile(r"\p{L}")
FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte sequences, one row per text."""
    n, spots = len(bounds) - 1, len(data) - 2
    if spots <= 0:
        return np.zeros((n, SIZE), np.float32)
    low = FOLD[data]
    grams = low[:-2] | (low[1:-1] << np.uint32(8)) | (low[2:] << np.uint32(16))
    grams = ((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(bounds))
    inside = row[:-2] == row[2:]
    cells = (row[:-2] * SIZE + grams)[inside]
    return np.bincount(cells, minlength=n * SIZE).reshape(n, SIZE).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    languages: list[str]
    idf: np.ndarray
    centres: np.ndarray
    owner: np.ndarray
    cut: float

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its cosine for each row of counts."""
        near = unit(np.log1p(counts) * self.idf) @ self.centres.T
        best = near.argmax(1)
        return self.owner[best], np.clip(near[np.arange(len(near)), best], 0, 1)


def clusters(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Unit centres of up to ``k`` clusters of unit rows, by cosine."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(1).argmin()))
    centres = rows[chosen]
    for _ in range(steps):
        own = (rows @ centres.T).argmax(1)
        centres = unit(np.stack([rows[own == j].sum(0) if (own == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, doc_id: str, text: str, label: str, sample: int = 1600, k: int = 3) -> Centroids | None:
    """Centroids from about ``sample`` labelled documents, spread evenly over the languages.

    Every language has about ``FEWEST`` documents in it at least, or all if it has fewer.
    The sample is chosen by a hash of the id and is the only thing sent to the driver.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(doc_id, text, label)
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return None
    share, each = F.lit(-1).cast("long"), max(sample // len(counts), FEWEST)
    for name, n in counts.items():
        most = min(2**63 - 1, 2**63 * each // n)
        share = F.when(F.col(label) == name, F.lit(most).cast("long")).otherwise(share)
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64(doc_id, text), 1) <= share)

    def make():
        def compute(part: pa.RecordBatch) -> dict[str, object]:
            data, bounds = text_bytes(part.column(part.schema.get_field_index(text)))
            rows = []
            for a in range(0, part.num_rows, ROWS):
                own = bounds[a : a + ROWS + 1]
                rows += [r.tobytes() for r in gram_counts(data[own[0] : own[-1]], own - own[0])]
            return {"counts": rows}

        return compute

    rows = map_texts(chosen, text, "counts binary", make, drop=(text, doc_id)).collect()
    if not rows:
        return None
    matrix = np.log1p(np.stack([np.frombuffer(r["counts"], np.float32) for r in rows]))
    idf = (np.log((1 + len(rows)) / (1 + (matrix > 0).sum(0))) + 1).astype(np.float32)
    matrix, names = unit(matrix * idf), np.array([r[label] for r in rows])
    languages = sorted(set(names.tolist()))
    found = [clusters(matrix[names == x], k) for x in languages]
    centres = np.concatenate(found).astype(np.float32)
    owner = np.repeat(np.arange(len(languages)), [len(c) for c in found])
    cut = 0.5 * float(np.quantile((matrix @ centres.T).max(1), 0.001))
    return Centroids(languages, idf, centres, owner, cut)


def identify_language(
    docs: DataFrame, usable: Column, doc_id: str = "doc_id", text: str = "text", label: str = "lang", keep_text: bool = True
) -> DataFrame:
    """``docs`` with the predicted language of every whole text.

    Learns from the rows where ``usable`` holds and ``label`` is not null. Adds ``lang_pred``
    (a learned label; ``und`` if the text is null or has no letter, or nothing could be
    learned), ``score`` (cosine to the nearest centroid, 0 to 1) and ``lang_rejected``
    (``und``, or too far from every centroid). These replace input columns of the same
    names. Equal texts get equal results; an empty table gives an empty table.
    """
    model = fit(docs.where(usable), doc_id, text, label)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        model = shared.value

        def compute(part: pa.RecordBatch) -> dict[str, object]:
            data, bounds = text_bytes(part.column(part.schema.get_field_index(text)))
            plain = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
            lettered = plain[bounds[1:]] > plain[bounds[:-1]]
            for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
                lettered[i] = bool(LETTER.search(data[bounds[i] : bounds[i + 1]].tobytes().decode()))
            names, scores = [], []
            for a in range(0, part.num_rows, ROWS):
                own = bounds[a : a + ROWS + 1]
                if model is None:
                    names += ["und"] * (len(own) - 1)
                    scores += [0.0] * (len(own) - 1)
                    continue
                best, near = model.nearest(gram_counts(data[own[0] : own[-1]], own - own[0]))
                names += [model.languages[j] for j in best]
                scores += near.tolist()
            names = [x if ok else "und" for x, ok in zip(names, lettered)]
            scores = [x if name != "und" else 0.0 for x, name in zip(scores, names)]
            far = [name == "und" or x < model.cut for x, name in zip(scores, names)]
            return {"lang_pred": names, "score": scores, "lang_rejected": far}

        return compute

    fields = "lang_pred string, score double, lang_rejected boolean"
    return map_texts(docs, text, fields, make, drop=() if keep_text else (text,))
