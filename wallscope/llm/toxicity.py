"""Toxic spans and document scores by a linear-chain conditional random field.

Every word is clean or toxic. A word's own evidence is a sum of learned weights
for the word, its beginnings and its end; a transition table says how labels
follow each other. Forward and backward passes give each word's probability of
being toxic, all documents of a task at once. The spans are the words above one
half, and a document's score follows from its most likely toxic word, the
expected number of toxic words and its length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.llm.words import LOWER, MIB, PLAIN, map_text

#: Turns the bytes of a text into lower-case words parted by blanks.
TO_WORDS = bytes(int(LOWER[i]) if PLAIN[LOWER[i]] else 32 for i in range(256))
#: Known words of a task are forgotten beyond this number, and their evidence is worked out again.
REMEMBERED = 150_000
#: A feature marks words as toxic in training if it stands in so many toxic documents at least ...
MIN_TOXIC = 3
#: ... and, as a share of documents, in so many times more toxic than clean ones.
MIN_RATIO = 20.0


def word_features(word: bytes) -> list[str]:
    """A word as a whole, its first four and five letters, and its last three."""
    word = word.decode("utf-8", "replace")
    return [f"={word}", *(f"{word[:k]}~" for k in (4, 5) if len(word) >= k), f"~{word[-3:]}"]


class _Evidence(dict):
    """Each word's evidence for being toxic, as log odds, worked out when first needed."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def __missing__(self, word: bytes) -> float:
        get = self.weights.get
        value = self[word] = self.bias + sum(get(f, 0.0) for f in word_features(word))
        return value

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The evidence of all words, text by text, and the number of words of each text."""
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()
            out.append(np.fromiter(map(self.__getitem__, words), np.float64, len(words)))
            if len(self) > REMEMBERED:
                self.clear()
        return np.concatenate(out) if out else np.zeros(0), np.array([len(x) for x in out], np.int64)


def chain_marginals(evidence: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each word being toxic given its whole text, and the odds from the left and right alone.

    ``steps[a, b]`` is the factor for label ``b`` after ``a``. One pass forward and
    one back over the places 0, 1, ... of all texts that are still that long.
    """
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    order = np.argsort(-counts, kind="stable")
    first, sizes = first[order], counts[order]
    odds = np.exp(np.clip(evidence, -40, 40))
    left, right = odds.copy(), np.ones_like(odds)
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(1, longest + 2), side="right")
    (cc, ct), (tc, tt) = steps
    for t in range(1, longest):
        at = first[: alive[t]] + t
        before = left[at - 1]
        left[at] *= (ct + tt * before) / (cc + tc * before)
    for t in range(longest - 2, -1, -1):
        at = first[: alive[t + 1]] + t
        after = odds[at + 1] * right[at + 1]
        right[at] = (tc + tt * after) / (cc + ct * after)
    return np.log(left * right), left, right


@dataclass
class ToxicityModel:
    """Learned weights of features, transition factors, and the document score's coefficients."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    score: np.ndarray

    def document_inputs(self, marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each text: 1, its largest log odds, and the logs of its expected toxic words and of its words; as for no evidence if empty."""
        out = np.tile([1.0, -12.0, np.log(1e-3), 0.0], (len(counts), 1))
        out[:, 3] = np.log1p(counts)
        some = counts > 0
        if some.any():
            first = np.concatenate([[0], np.cumsum(counts)])[:-1][some]
            out[some, 1] = np.clip(np.maximum.reduceat(marginals, first), -12, 12)
            out[some, 2] = np.log(1e-3 + np.add.reduceat(1 / (1 + np.exp(-marginals)) * (marginals > -4), first))
        return out


def train(texts: list[str], toxic: list[int], rounds: int = 2, context: int = 20, marks_each: int = 50) -> ToxicityModel:
    """Fit the field on documents that are marked as toxic or not as a whole.

    Words get their labels first, by :func:`toxic_marks`. The field is fit to the
    words around toxic ones, up to ``marks_each`` in a document so that a very long one doesn't
    outweigh the others, and to a stretch of each clean document. Each further
    round adds the stretch of each clean document that looks worst to the model so
    far.
    """
    toxic = np.array(toxic, bool)
    split = [(t or "").encode("utf-8", "replace").translate(TO_WORDS).split() for t in texts]
    marks = toxic_marks(split, toxic)
    marked = {w for words, bad in zip(split, toxic) if bad for w in set(words) if any(f in marks for f in word_features(w))}

    runs, labels, worst = [], [], [k * 2654435761 % max(1, len(words)) for k, words in enumerate(split)]
    for turn in range(rounds):
        for k, (words, bad) in enumerate(zip(split, toxic)):
            for i in ([i for i, w in enumerate(words) if w in marked][:marks_each] if turn == 0 else []) if bad else [worst[k]]:
                runs.append(words[max(0, i - context): i + context])
                labels.append([bool(bad) and w in marked for w in runs[-1]])
        model = _fit(runs, labels)
        evidence, counts = _Evidence(model.weights, model.bias).of(texts)
        marginals = chain_marginals(evidence, counts, model.steps)[0]
        ends = np.cumsum(counts)
        worst = [int(marginals[e - n: e].argmax()) if n else 0 for e, n in zip(ends, counts)]
    model.score = _logistic(model.document_inputs(marginals, counts), toxic.astype(float))
    return model


def toxic_marks(documents: list[list[bytes]], toxic: np.ndarray) -> set[str]:
    """The features that explain why documents are toxic.

    Of the features that are far more frequent in toxic documents, the one in
    most unexplained toxic documents is taken again and again, so words that
    merely go along with toxic ones, as in copies of a document, are left out.
    Others as frequent as half of those taken are then added.
    """
    of = lambda k: {f for w in set(documents[k]) for f in word_features(w)}
    bad, good = np.flatnonzero(toxic).tolist(), np.flatnonzero(~toxic).tolist()
    frequent = {f for f, n in Counter(f for k in bad for f in of(k)).items() if n >= MIN_TOXIC}
    clean = Counter(f for k in good for f in of(k) & frequent)
    within: dict[str, set[int]] = {}
    for k in bad:
        for f in of(k) & frequent:
            within.setdefault(f, set()).add(k)
    n_clean, n_toxic = max(1, (~toxic).sum()), max(1, toxic.sum())
    telling = {f: ks for f, ks in within.items() if len(ks) / n_toxic >= MIN_RATIO * (clean[f] + 0.05) / n_clean}
    taken, left = [], set(bad)
    while telling:
        best = max(telling, key=lambda f: (len(telling[f] & left), len(telling[f]), f))
        if len(telling[best] & left) < MIN_TOXIC:
            break
        left -= telling[best]
        taken.append(best)
    usual = np.median([len(telling[f]) for f in taken]) if taken else 0
    return {f for f, ks in telling.items() if f in taken or 2 * len(ks) >= usual}


def _fit(runs: list[list[bytes]], labels: list[list[bool]], steps: int = 50) -> ToxicityModel:
    """Weights and transitions that make the labels of the runs likely, by gradient ascent with a rate for each weight."""
    index: dict[str, int] = {}
    rows = {w: [index.setdefault(f, len(index)) for f in word_features(w)] for w in {w: 0 for run in runs for w in run}}
    width = max(map(len, rows.values()), default=1)
    table = np.array([rows[w] + [len(index)] * (width - len(rows[w])) for run in runs for w in run], np.int64).reshape(-1, width)
    truth = np.array([y for run in labels for y in run], float)
    counts = np.array([len(r) for r in runs], np.int64)
    weights, bias, transition = np.zeros(len(index) + 1), -3.0, np.zeros((2, 2))
    follow = np.flatnonzero(np.diff(np.repeat(np.arange(len(counts)), counts)) == 0) + 1
    gold = np.array([[((truth[follow - 1] == a) & (truth[follow] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    size = np.full(len(weights), 1e-8)
    for _ in range(steps if len(truth) else 0):
        evidence, factors = bias + weights[table].sum(1), np.exp(transition)
        marginals, left, right = chain_marginals(evidence, counts, factors)
        wrong = truth - 1 / (1 + np.exp(-marginals))
        slope = np.bincount(table.ravel(), np.repeat(wrong, width), len(weights)) - 0.05 * weights
        slope[-1] = 0
        size += slope**2
        weights += 0.5 * slope / np.sqrt(size)
        bias += 0.5 * wrong.mean()
        before, after = left[follow - 1], np.exp(evidence[follow]) * right[follow]
        pairs = np.array([[factors[0, 0] + 0 * after, factors[0, 1] * after], [factors[1, 0] * before, factors[1, 1] * before * after]])
        transition += 2 * (gold - (pairs / pairs.sum((0, 1))).sum(2)) / max(1, len(follow))
    return ToxicityModel({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-4}, float(bias), np.exp(transition), np.zeros(4))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton steps."""
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
    return b


def train_from(documents: DataFrame, labels: DataFrame, sample: int = 1000, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model on up to ``sample`` toxic and ``sample`` clean labelled documents, those with the smallest hashes of their ids.

    Scores hold for the share of toxic documents among all labelled ones, not for
    that of the sample.
    """
    known = labels.select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).alias("toxic")).where("id is not null and toxic is not null").distinct()
    ids = [r for bad in (True, False) for r in known.where(F.col("toxic") == bad).orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    chosen = F.broadcast(documents.sparkSession.createDataFrame(ids, "id long, toxic boolean"))  # 2 * sample rows at most
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id").orderBy("id", F.xxhash64("text")).collect()
    model = train([r.text for r in rows], [int(r.toxic) for r in rows])
    share = lambda of: np.log((1 + sum(n for bad, n in of if bad)) / (1 + sum(n for bad, n in of if not bad)))
    model.score[0] += share(known.groupBy("toxic").count().collect()) - share([(r.toxic, 1) for r in rows])
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``toxic_spans``, the start and end of each run of toxic words in characters.

    A null or empty text has no evidence and scores as a text of clean words.
    Columns named like an added one are replaced.
    """
    known: list[_Evidence] = []

    def compute(texts: pa.Array) -> list:
        if not known:
            known.append(_Evidence(model.weights, model.bias))
        texts = texts.to_pylist()
        evidence, counts = known[0].of(texts)
        marginals = chain_marginals(evidence, counts, model.steps)[0]
        x = model.document_inputs(marginals, counts)
        score = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        ends = np.cumsum(counts)
        spans = [toxic_spans(texts[k], marginals[ends[k] - counts[k]: ends[k]] > 0) if x[k, 1] > 0 else [] for k in range(len(texts))]
        return [score, spans]

    return map_text(df, compute, "score double, toxic_spans array<struct<start:int,end:int>>", text, keep, 8 * MIB)


def drop_toxic(df: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose texts score below ``threshold``."""
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text]).alias("row")
    scored = score_toxicity(df.select(others, F.col(f"`{text}`").alias("text")), model).where(F.col("score") < threshold)
    return scored.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns])


def toxic_spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Start and end of each run of toxic words; ``toxic`` has a flag for each word."""
    spans, before = [], False
    for word, bad in zip(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text), toxic):
        if bad and before:
            spans[-1]["end"] = word.end()
        elif bad:
            spans.append({"start": word.start(), "end": word.end()})
        before = bad
    return spans
