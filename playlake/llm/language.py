"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of its hashed byte trigrams, normalised to length one.
Each language has several centroids, found by clustering its training vectors, since
one language holds several kinds of text.  The centroid with the largest cosine names
the language; a text that is further from all centroids than any ordinary text is
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, map_rows

BUCKETS = 4096
CENTROIDS = 4
#: Labelled rows that training reads at most: of each language, and together.
ROWS_PER_LANGUAGE = 300
TRAINING_ROWS = 3000
#: A text is rejected below this share of the smallest cosine of 99 % of the training texts.
#: A short text can't come as close to a centroid, so it is allowed less in proportion to the
#: root of its trigrams, up to ``FULL_LENGTH``.
REJECTED_SHARE = 0.35
FULL_LENGTH = 200
UNKNOWN = "und"
ROUNDS = 8


@dataclass(frozen=True)
class Centroids:
    """Unit vectors with their languages, the trigram weights, and the smallest cosine."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    closest_allowed: float


#: ASCII letters and all bytes of other characters stay; everything else parts words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams of the UTF-8 bytes of a text's lower-cased words."""
    words = b" ".join(text.lower().encode().translate(LETTERS).split())
    data = np.frombuffer(b" %b  " % words, np.uint8).astype(np.uint32)
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B)
    mixed += data[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=BUCKETS)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, number: int) -> np.ndarray:
    """Centroids of unit vectors, by cosine; the first ones lie far from each other."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(number, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(ROUNDS):
        own = (rows @ centroids.T).argmax(axis=1)
        filled = [rows[own == k].mean(axis=0) for k in range(len(centroids)) if (own == k).any()]
        centroids = unit(np.array(filled))
    return centroids


def fit_centroids(labelled: DataFrame) -> Centroids:
    """Centroids from ``doc_id, text, lang``, with a bounded sample of the rows.

    At most ``ROWS_PER_LANGUAGE`` rows of each language and ``TRAINING_ROWS`` together
    are read, chosen by a hash of the row; rows without text or language are not used, and
    repeated rows count once.
    """
    usable = labelled.select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Rows are drawn by their hashes alone, so that only the texts drawn leave their tasks.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = usable.select("lang", "draw").distinct().withColumn("place", place)
    drawn = drawn.where(F.col("place") <= ROWS_PER_LANGUAGE).orderBy("place", "lang").limit(TRAINING_ROWS)
    sample = usable.join(F.broadcast(drawn), ["lang", "draw"]).dropDuplicates(["lang", "draw"])

    def counts(part: pa.RecordBatch) -> dict[str, list]:
        made = [trigram_counts(text).astype("<u4").tobytes() for text in part.column(1).to_pylist()]
        return {"lang": part.column(0), "counts": made}

    columns = [F.col("lang"), F.col("text")]
    rows = map_parts(sample, columns, counts, "lang string, counts binary")
    found = sorted((row.lang, bytes(row.counts)) for row in rows.collect())
    if not found:
        return Centroids([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), 0.0)
    languages = np.array([lang for lang, _ in found])
    table = np.array([np.frombuffer(data, "<u4") for _, data in found])
    weights = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))) + 1
    table = unit(np.log1p(table) * weights)
    names, centroids = [], []
    for name in sorted(set(languages)):
        own = cluster(table[languages == name], CENTROIDS)
        names += [str(name)] * len(own)
        centroids.append(own)
    together = np.concatenate(centroids)
    cosines = (table @ together.T).max(axis=1)
    return Centroids(names, together, weights, REJECTED_SHARE * float(np.quantile(cosines, 0.01)))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(texts: list[str | None], model: Centroids) -> list[tuple[str, float, bool]]:
    """Language, cosine (0 to 1) and whether it is rejected, of each text."""
    found = [(UNKNOWN, 0.0, True)] * len(texts)
    readable = [i for i, text in enumerate(texts) if has_letter(text)]
    if not model.languages:
        return found
    for start in range(0, len(readable), 512):
        some = readable[start : start + 512]
        counts = np.array([trigram_counts(texts[i]) for i in some])
        cosines = unit(np.log1p(counts) * model.weights) @ model.vectors.T
        least = model.closest_allowed * np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_LENGTH))
        best, scores = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
        for k, i in enumerate(some):
            found[i] = model.languages[best[k]], float(scores[k]), bool(scores[k] < least[k])
    return found


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``documents``.

    ``labelled`` (``doc_id, text, lang``) is what the centroids learn from.  A text that is
    null or has no letter gets the language ``und``, score 0, and is rejected.  Equal cosines
    go to the first language by name.  Repeated rows give repeated results, and an empty
    table gives none; without usable labelled rows, every text gets ``und``.  Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_centroids(labelled))

    def predict(part: pa.RecordBatch) -> dict[str, list]:
        made = identify(part.column(1).to_pylist(), model.value)
        names = ("lang_pred", "score", "rejected")
        return {"doc_id": part.column(0)} | {
            name: [row[k] for row in made] for k, name in enumerate(names)
        }

    return map_parts(
        documents,
        [F.col("doc_id").cast("long"), F.col("text")],
        predict,
        "doc_id long, lang_pred string, score double, rejected boolean",
    )


def keep_identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text isn't rejected, with all their columns."""
    model = documents.sparkSession.sparkContext.broadcast(fit_centroids(labelled))

    def keep(part: pa.RecordBatch) -> pa.RecordBatch:
        found = identify(part.column("text").to_pylist(), model.value)
        return part.filter(pa.array([not rejected for _, _, rejected in found], pa.bool_()))

    return map_rows(documents, keep)
