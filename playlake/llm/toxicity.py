"""Toxicity from a weighted finite-state pattern grammar over clauses.

Small transducers mark the words of a clause as insult, threat, target, negation or report.
Their composition reads a clause once and emits one pattern for each insult or threat in it:
aimed at somebody, plain, negated, or reported as somebody else's words.  A document's score
follows from how often each pattern occurs.  Which words insult, in any language, and the
patterns' weights are learned from labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts

#: Labelled rows that training reads at most, of each label.
ROWS_PER_LABEL = 4000
#: Learned insults at most, and what a word needs to be one.
MOST_INSULTS = 5000
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_SURPRISE = 4, 0.85, 5.0
#: Different words that an insult must be seen behind; words of one copied passage are not.
LEAST_CONTEXTS = 4

INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 3, 4, 5
# Common English words of each kind.
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless "
    "disgusting imbecile jerk bastard coward clown",
    THREAT: "kill hurt destroy beat stab shoot burn strangle punish",
    TARGET: "you your yours u he she they him her them his their this these those",
    NEGATION: "not no never neither nor without isn aren wasn don doesn didn won",
    REPORT: "said says say wrote writes called calls quoted quote claimed told according",
}
PATTERNS = ("plain", "aimed", "negated", "reported", "threat")
CLAUSE_END = re.compile(r"[.,;:!?\n]+")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

#: Weights before any labels are seen: a constant, then one for each pattern and for variety.
PRIOR = np.array([-3.0, 2.0, 2.5, 0.5, 0.5, 2.0, 1.0])


@dataclass(frozen=True)
class Grammar:
    """What each marked word is, and the weights of a document's patterns."""

    kinds: dict[bytes, int]
    weights: np.ndarray


def words_of(clause: str) -> list[bytes]:
    return clause.encode().translate(WORD_BYTES).split()


def clause_patterns(kinds: list[int]) -> list[int]:
    """The patterns that the composed transducers emit for one clause.

    The state is which of target, negation and report came before; a target behind counts too.
    """
    negated = reported = False
    aimed = TARGET in kinds
    out = []
    for kind in kinds:
        if kind == NEGATION:
            negated = not negated
        elif kind == REPORT:
            reported = True
        elif kind == INSULT:
            out.append(3 if reported else 2 if negated else 1 if aimed else 0)
        elif kind == THREAT and aimed and not (negated or reported):
            out.append(4)
    return out


def features(text: str | None, kinds: dict[bytes, int]) -> list[float]:
    """Counts of each pattern on a log scale, and of different marked words."""
    counts, different = [0] * len(PATTERNS), set()
    find = kinds.get
    for clause in CLAUSE_END.split((text or "").lower()):
        words = words_of(clause)
        marked = [(find(word), word) for word in words if word in kinds]
        if any(kind <= THREAT for kind, _ in marked):
            for pattern in clause_patterns([kind for kind, _ in marked]):
                counts[pattern] += 1
            different |= {word for kind, word in marked if kind == INSULT}
    return [1.0, *np.log1p([*counts, len(different)])]


def scores(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def fit_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression towards ``PRIOR``, by Newton's method."""
    weights = PRIOR.copy()
    for _ in range(25):
        found = scores(rows, weights)
        slope = rows.T @ (found - labels) + (weights - PRIOR)
        curve = (rows * (found * (1 - found))[:, None]).T @ rows + np.eye(rows.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def insults_of(sample: DataFrame) -> list[str]:
    """Words that toxic documents have and others don't, more than chance explains."""

    def count(part: pa.RecordBatch) -> dict[str, list]:
        found: dict[bytes, list[int]] = {}
        for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            for word in set(words_of((text or "").lower())):
                found.setdefault(word, [0, 0])[toxic] += 1
        return {
            "word": [word.decode() for word in found],
            "clean": [n for n, _ in found.values()],
            "toxic": [n for _, n in found.values()],
        }

    counts = map_parts(
        sample, [F.col("toxic"), F.col("text")], count, "word string, clean long, toxic long"
    )
    totals = sample.agg(F.avg("toxic").alias("rate")).first()
    rate = min(max(totals.rate or 0.5, 0.01), 0.99)
    toxic, all_of = F.sum("toxic"), F.sum("clean") + F.sum("toxic")
    surprise = (toxic - rate * all_of) / F.sqrt(all_of * rate * (1 - rate))
    words = counts.groupBy("word").agg(
        toxic.alias("toxic"), (toxic / all_of).alias("share"), surprise.alias("surprise")
    )
    words = words.where(
        (F.col("toxic") >= LEAST_DOCUMENTS)
        & (F.col("share") >= LEAST_SHARE)
        & (F.col("surprise") >= LEAST_SURPRISE)
    )
    ranked = words.orderBy(F.desc("surprise"), "word").limit(MOST_INSULTS)
    return in_contexts(sample, {row.word.encode() for row in ranked.collect()})


def in_contexts(sample: DataFrame, words: set[bytes]) -> list[str]:
    """The words that toxic documents have behind enough different words."""

    def look(part: pa.RecordBatch) -> dict[str, list]:
        found = set()
        for text in part.column(0).to_pylist():
            own = words_of((text or "").lower())
            found |= {(b, a) for a, b in zip([b"", *own], own, strict=False) if b in words}
        return {"word": [x.decode() for x, _ in found], "before": [x.decode() for _, x in found]}

    toxic = sample.where("toxic = 1")
    seen = map_parts(toxic, [F.col("text")], look, "word string, before string").distinct()
    often = seen.groupBy("word").count().where(F.col("count") >= LEAST_CONTEXTS)
    return sorted(row.word for row in often.collect())


def fit_grammar(documents: DataFrame, labels: DataFrame) -> Grammar:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of those documents.

    At most ``ROWS_PER_LABEL`` rows of each label are read, chosen by a hash of their ids.
    Insults are learned from one half and weights from the other, so that chance finds get
    no weight.
    """
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = chosen.withColumn("place", place).where(F.col("place") <= ROWS_PER_LABEL)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    kinds = {word.encode(): INSULT for word in insults_of(sample.where(half == 0))}
    kinds |= {word.encode(): kind for kind, words in WORDS.items() for word in words.split()}

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        rows = [features(text, kinds) for text in part.column(1).to_pylist()]
        return {"toxic": part.column(0), "features": rows}

    columns = [F.col("toxic"), F.col("text")]
    rows = map_parts(sample.where(half == 1), columns, measure, "toxic int, features array<double>")
    found = rows.collect()
    if not found:
        return Grammar(kinds, PRIOR)
    table = np.array([row.features for row in found])
    return Grammar(kinds, fit_weights(table, np.array([row.toxic for row in found])))


def score_toxicity(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every document.

    The grammar learns from ``labels`` for ``labelled``.  A null text counts as empty and gets the
    score of a text without patterns.  Without labels the grammar's own words and weights are used.
    Repeated rows give repeated results; an empty table gives none; columns other than ``doc_id``
    and ``text`` are not read.
    """
    grammar = documents.sparkSession.sparkContext.broadcast(fit_grammar(labelled, labels))

    def score(part: pa.RecordBatch) -> dict[str, list]:
        own = grammar.value
        rows = np.array([features(text, own.kinds) for text in part.column(1).to_pylist()])
        found = scores(rows.reshape(-1, len(PRIOR)), own.weights)
        return {
            "doc_id": part.column(0),
            "score": found.tolist(),
            "predicted": (found >= 0.5).astype(int).tolist(),
        }

    columns = [F.col("doc_id").cast("long"), F.col("text")]
    return map_parts(documents, columns, score, "doc_id long, score double, predicted int")
