"""Personal data in texts: exact patterns, and a learned tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form. The tagger, a bidirectional LSTM over characters
whose labels a conditional random field ties together, is trained on the
patterns' own finds, some of them respelled ("name (at) host", a phone number
without its plus), and so also finds such forms. Windows overlap: a character
takes its label from the window in which it lies most centrally, and the spans
are read off the text as a whole.

All these forms have a digit, an @ or an "(at)". Windows are laid where one of these
or a "(dot)" stands, over the whole address next to it; nothing elsewhere could be
reported. An address may be longer than a window, so what the tagger finds of it is
extended to its ends.
"""

from __future__ import annotations

import random
import re
import warnings
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.llm.words import map_text
from wallscope.sources.storage import discard, store

KINDS = ("email", "ip", "card", "phone")
#: Kinds that the tagger knows. Secrets have no exact pattern: only those after a telling word serve as examples.
TAGGED = (*KINDS, "secret")
#: Labels: 0 is none; 2 k + 1 begins a span of kind k, and 2 k + 2 continues it.
LABELS = 2 * len(TAGGED) + 1
WINDOW, STRIDE = 64, 32
CONTEXT = 24  #: characters around a digit or sign that windows cover at least
MARGIN = 8  #: characters around a whole address that windows cover
HIDDEN = 24
SYMBOLS = 130  #: ASCII in lower case, 128 for any other character, 129 for the end of a text

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|passw(?:or)?d|api[_-]?key)\s?[=:]\s?[\"']?([\w/+.-]{12,48})(?![\w/+.-])")
_SIGNS = re.compile(r"(?i)[0-9@]|[(\[](?:at|dot)[)\]]")
_RUN = re.compile(r"(?i)(?:[\w.%+-]++|\x20?(?:@|[(\[](?:at|dot)[)\]])\x20?)*+")
_MORE_HOST = re.compile(r"(?i)[\w-]*+(?:\.[\w-]++|\x20?[(\[]dot[)\]]\x20?[\w-]++)*+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of all finds of the patterns, in order; finds of one kind don't overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            spans.append(("email", start, host.end()))
            done = host.end()
        else:
            done = max(done, at)
        at = text.find("@", max(done, at + 1))
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(spans, key=lambda s: (s[1], TAGGED.index(s[0])))


def _symbols(text: str) -> np.ndarray:
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.int64)
    return codes + 32 * ((codes >= ord("A")) & (codes <= ord("Z")))


@dataclass
class Tagger:
    """Weights: for each direction the symbols' and the hidden state's share in the gates; the output; the transitions."""

    inputs: list[np.ndarray]
    hidden: list[np.ndarray]
    output: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape)
        model = cls([draw(SYMBOLS, 4 * HIDDEN) for _ in "<>"], [draw(HIDDEN, 4 * HIDDEN) for _ in "<>"], draw(2 * HIDDEN + 1, LABELS), np.zeros((LABELS, LABELS)))
        for w in model.inputs:
            w[:, HIDDEN: 2 * HIDDEN] += 1.0  # remember at first
        return model

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.hidden, self.output, self.moves]

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each label's score at each place (place, window, label), and what the backward pass needs."""
        runs = [_lstm(x[::step], w, u) for step, w, u in zip((1, -1), self.inputs, self.hidden)]
        both = np.concatenate([runs[0][0], runs[1][0][::-1], np.ones((*x.shape, 1))], axis=2)
        return both @ self.output, (both, runs)

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The most likely label sequence of each window (Viterbi)."""
        scores = self.scores(x)[0]
        best, back = scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + self.moves
            back.append(ways.argmax(1))
            best = ways.max(1) + s
        path = [best.argmax(1)]
        for b in back[::-1]:
            path.append(b[np.arange(len(b)), path[-1]])
        return np.array(path[::-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(x: np.ndarray, inputs: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, list]:
    h = c = np.zeros((x.shape[1], HIDDEN))
    out, kept = [], []
    for symbols in x:
        g = inputs[symbols] + h @ hidden
        gates, new = _sigmoid(g[:, : 3 * HIDDEN]), np.tanh(g[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, f * c + i * new
        kept.append((h, before, c, i, f, o, new))
        h = o * np.tanh(c)
        out.append(h)
    return np.array(out), kept


def _lstm_slopes(x: np.ndarray, kept: list, slopes: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the input and hidden weights, given those of the outputs."""
    d_in, d_hidden, dh, dc = np.zeros((SYMBOLS, 4 * HIDDEN)), np.zeros_like(hidden), 0.0, 0.0
    for symbols, (h, before, c, i, f, o, new), slope in zip(x[::-1], kept[::-1], slopes[::-1]):
        dh, t = slope + dh, np.tanh(c)
        dc = dc + dh * o * (1 - t * t)
        dg = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - new * new)], axis=1)
        np.add.at(d_in, symbols, dg)
        d_hidden += h.T @ dg
        dh, dc = dg @ hidden.T, dc * f
    return d_in, d_hidden


def _field_slopes(scores: np.ndarray, moves: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log likelihood of the true labels, for the scores and the transitions, by forward and backward sums."""
    steps, n, _ = scores.shape
    norm = lambda a: a / a.sum(1, keepdims=True)
    local, factor = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
    left, right = [norm(local[0])], [np.ones((n, LABELS))]
    for e in local[1:]:
        left.append(norm(left[-1] @ factor * e))
    for e in local[:0:-1]:
        right.append(norm((right[-1] * e) @ factor.T))
    left, right = np.array(left), np.array(right[::-1])
    marginals = left * right
    marginals /= marginals.sum(2, keepdims=True)
    d_scores = np.eye(LABELS)[truth] - marginals
    after = local[1:] * right[1:]
    total = np.einsum("tna,ab,tnb->tn", left[:-1], factor, after)
    d_moves = -factor * np.einsum("tna,tnb->ab", left[:-1] / total[:, :, None], after)
    np.add.at(d_moves, (truth[:-1], truth[1:]), 1)
    return d_scores, d_moves


def example_spans(text: str) -> list[Span]:
    """What the tagger learns from: the patterns' finds, and codes that follow a word like "token"."""
    return pattern_spans(text) + [("secret", *m.span(1)) for m in _SECRET.finditer(text) if re.search("[0-9]", m[1])]


def train(labelled: list[tuple[str, list[Span]]], steps: int = 300, batch: int = 64, seed: int = 7) -> Tagger | None:
    """A tagger fit to labelled spans, or None if there are none."""
    rng = random.Random(seed)
    examples = [(text, s) for text, spans in labelled for s in spans]
    if not examples:
        return None
    model = Tagger.new(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    by_kind = [[e for e in examples if e[1][0] == k] for k in TAGGED]
    by_kind = [e for e in by_kind if e]
    for step in range(1, steps + 1):
        x, truth = (np.array(a).T for a in zip(*(_example(rng, *rng.choice(rng.choice(by_kind))) for _ in range(batch))))
        scores, (both, runs) = model.scores(x)
        d_scores, d_moves = _field_slopes(scores, model.moves, truth)
        d_both = d_scores @ model.output.T
        forward = _lstm_slopes(x, runs[0][1], d_both[:, :, :HIDDEN], model.hidden[0])
        backward = _lstm_slopes(x[::-1], runs[1][1], d_both[::-1, :, HIDDEN: 2 * HIDDEN], model.hidden[1])
        slopes = [forward[0], backward[0], forward[1], backward[1], np.einsum("tnh,tnl->hl", both, d_scores), d_moves]
        for w, d, (m, v) in zip(model.weights(), slopes, moments):  # Adam
            m += 0.1 * (d / batch - m)
            v += 0.01 * ((d / batch) ** 2 - v)
            w += 0.01 * min(1.0, 2 - 2 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def respelled(rng: random.Random, kind: str, value: str) -> str:
    """A find as people also write it to hide it, or without a part that the patterns need."""
    if kind == "email":
        at, dot = rng.choice([(" (at) ", "."), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "."), (" @ ", "."), (" (at) ", " (dot) ")])
        name, _, host = value.partition("@")
        value = name + at + host.replace(".", dot)
        return value.upper() if rng.random() < 0.3 else value
    if kind == "phone":
        return rng.choice([value[1:], "00" + value[1:], value.partition(" ")[2] or value[1:]])
    return value


def near_miss(rng: random.Random) -> str:
    """A number or code that is no personal data, though it may look like some."""
    digits = lambda n, of="0123456789": "".join(rng.choice(of) for _ in range(n))
    return rng.choice([
        lambda: digits(rng.choice([1, 2, 4, 6, 8, 18, 24])),
        lambda: digits(rng.choice([8, 18, 24, 40]), "0123456789abcdef"),
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: f"{rng.randint(1, 28):02}.{rng.randint(1, 12):02}.{rng.randint(1900, 2030)}",
        lambda: f"97{rng.choice('89')}-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",  # a book number
        lambda: f"{rng.choice(['v', 'version ', ''])}{digits(1)}.{digits(rng.choice([1, 2]))}.{digits(rng.choice([1, 2]))}",
        lambda: f"{digits(rng.choice([1, 2]))},{digits(3)},{digits(3)}.{digits(2)}",
        lambda: f"{digits(4)}-{digits(4)}",  # years, pages
    ])()


def _example(rng: random.Random, text: str, span: Span) -> tuple[np.ndarray, np.ndarray]:
    """A window around a span, at a random offset, with its labels; at times the span is respelled or gives way to a near miss."""
    kind, start, end = span
    value, label, turn = text[start:end], TAGGED.index(kind), rng.random()
    if turn < 0.4:
        value = respelled(rng, kind, value)
    elif turn < 0.65:
        value, label = value if kind == "secret" and turn < 0.55 else near_miss(rng), None
    before, after = text[max(0, start - WINDOW): start], text[end: end + WINDOW]
    if kind == "secret":  # a code is no secret without the telling word, which is set apart in many ways
        apart = rng.choice([' = "', '="', ": ", ":", "=", " = '", ': "'])
        before = re.sub(r"\S*\s?[=:]\s?[\"']?$", "", before) if label is None else re.sub(r"\s?[=:]\s?[\"']?$", apart, before)
    before, after = (_SECRET.sub("", t) for t in (before, after))
    if re.search(_SIGNS, before + after):  # other finds nearby would lack their labels
        before, after = (re.sub(_SIGNS, "x", t) for t in (before, after))
    begin = max(0, len(before) - rng.randint(0, WINDOW - 8))
    symbols = np.full(WINDOW, SYMBOLS - 1)
    labels = np.zeros(WINDOW, np.int64)
    own = _symbols((before + value + after)[begin: begin + WINDOW])
    symbols[: len(own)] = own
    if label is not None:
        at = len(before) - begin
        labels[at: at + len(value)] = 2 * label + 2
        if at < WINDOW:
            labels[at] = 2 * label + 1
    return symbols, labels


def _name_start(text: str, at: int, least: int) -> int:
    """Where the run of address characters before ``at`` begins, not before ``least``."""
    while at > least and (text[at - 1].isalnum() or text[at - 1] in "._%+-"):
        at -= 1
    return at


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits, @, (at) and (dot) signs, with the whole addresses next to them."""
    start, end, reach = -1, -1, 0
    for m in _SIGNS.finditer(text):
        first = m.start() - CONTEXT
        if m.start() >= reach:  # else the address around it is covered
            blank = m.start() > reach and text[m.start() - 1] == " " and not m.group().isdigit()
            first = min(first, _name_start(text, m.start() - blank, reach) - MARGIN)
            reach = max(m.end(), _RUN.match(text, m.start()).end())
        if start < 0:
            start = max(0, first)
        elif first > end:
            yield start, end
            start = first
        end = min(len(text), max(m.end() + CONTEXT, reach + MARGIN))
    if start >= 0:
        yield start, end


def tagged_spans(model: Tagger, texts: list[str], batch: int = 2048) -> list[list[Span]]:
    """The tagger's spans of each text, as far as their digits and signs bear them out."""
    out: list[list[Span]] = [[] for _ in texts]
    windows: list[np.ndarray] = []
    regions: list[tuple[int, int, int, list[tuple[int, int]]]] = []

    def flush() -> None:
        if windows:
            labels = model.labels(np.array(windows).T).T
            for k, start, end, offsets in regions:
                merged = np.zeros(end - start, np.int64)
                nearest = np.full(end - start, -1)
                for row, at in offsets:
                    size = min(WINDOW, end - start - at)
                    inner = np.minimum(np.arange(size) if at else np.full(size, WINDOW), np.arange(WINDOW, 0, -1)[:size] if at + WINDOW < end - start else WINDOW)
                    better = inner > nearest[at: at + size]
                    merged[at: at + size][better] = labels[row][:size][better]
                    nearest[at: at + size][better] = inner[better]
                out[k] += _read_off(texts[k], start, merged)
        windows.clear()
        regions.clear()

    for k, text in enumerate(texts):
        for start, end in _regions(text):
            symbols, offsets = _symbols(text[start:end]), []
            for at in range(0, max(1, end - start - WINDOW + STRIDE), STRIDE):
                window = np.full(WINDOW, SYMBOLS - 1)
                part = symbols[at: at + WINDOW]
                window[: len(part)] = part
                offsets.append((len(windows), at))
                windows.append(window)
            regions.append((k, start, end, offsets))
            if len(windows) >= batch:
                flush()
    flush()
    return out


def _read_off(text: str, start: int, labels: np.ndarray) -> Iterator[Span]:
    kinds = (labels + 1) // 2
    cuts = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (labels % 2 == 1))
    done = start
    for a, b in zip(cuts, [*cuts[1:], len(labels)]):
        if kinds[a] and start + b > done:
            value, kind = text[start + a: start + b], TAGGED[kinds[a] - 1]
            first, last = int(start + a + len(value) - len(value.lstrip())), int(start + a + len(value.rstrip()))
            if kind == "email" and re.search(r"(?i)@|[(\[]at[)\]]", value):
                first, last = _name_start(text, max(first, done), done), _MORE_HOST.match(text, last).end()
            if kind == "secret":
                if labels[a] % 2 == 0:  # the end of a code whose beginning doesn't look like a secret
                    continue
                first, last = _code_around(text, first, last, done)
            if _borne_out(kind, text[first:last]):
                yield kind, first, last
                done = last


def _code_around(text: str, first: int, last: int, least: int) -> tuple[int, int]:
    """The whole run of letters, digits and the signs of codes around a find, not before ``least``."""
    while first > least and (text[first - 1].isalnum() or text[first - 1] in "/+._-"):
        first -= 1
    return first, re.compile(r"[\w/+.-]*").match(text, last).end()


def _borne_out(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return bool(re.fullmatch(r"(?i)[\w.%+-]+ ?(@|[(\[]at[)\]]) ?[\w-]+( ?(\.|[(\[]dot[)\]]) ?[\w-]+)+", value))
    if kind == "ip":
        return bool(re.fullmatch(_IP, value)) and all(len(p) < 9 and int(p) <= 255 for p in value.split("."))
    if kind == "secret":
        return len(value) >= 12 and value.isascii() and len(digits) >= 3 and len(digits) < len(value)
    if kind == "card":
        return bool(re.fullmatch(r"[0-9]([\x20.-]{0,2}[0-9])+", value)) and 14 <= len(digits) <= 19 and luhn(digits)
    return bool(re.fullmatch(r"[+(]?[0-9]+([\x20().-]{1,3}[0-9]+)+", value)) and 10 <= len(digits) <= 15


def _with_tagged(base: list[Span], tagged: list[Span]) -> list[Span]:
    """The patterns' finds and the tagger's that overlap none of them, in order."""
    starts, reach = [a for _, a, _ in base], list(accumulate((b for *_, b in base), max))
    apart = lambda s: not (i := bisect_left(starts, s[2])) or reach[i - 1] <= s[1]
    return sorted(base + [s for s in tagged if apart(s)], key=lambda s: (s[1], TAGGED.index(s[0])))


def train_from(documents: DataFrame, sample: int = 100, text: str = "text") -> Tagger | None:
    """A tagger trained on one find in each of up to ``sample`` documents for each kind, those with the smallest text hashes.

    Only documents in which a kind is found count, however rare they are, and
    only the :data:`WINDOW` characters on either side of a find of at most that
    length leave the tasks. Warns of kinds without any; without all of them there is no tagger.
    """
    body = F.col(f"`{text}`").cast("string")
    likely = r"@|[0-9]\.[0-9]|\+[0-9]|[0-9](?:[\x20-]?[0-9]){13}|(?i:token|secret|passw|key)\s?[=:]"
    some = documents.select(body.alias("text"), F.xxhash64(body).alias("h")).where(F.col("text").rlike(likely))

    def stretches(text: str) -> list[dict]:
        first = {k: (a, b) for k, a, b in reversed(example_spans(text)) if b - a <= WINDOW}
        return [{"kind": k, "text": text[max(0, a - WINDOW): b + WINDOW], "start": min(a, WINDOW), "end": min(a, WINDOW) + b - a} for k, (a, b) in first.items()]

    finds = "finds array<struct<kind:string,text:string,start:int,end:int>>"
    found = map_text(some, lambda texts: [[stretches(t) for t in texts.to_pylist()]], finds, "text", ["h"])
    found = store(found.select("h", F.explode("finds").alias("x")).select("h", "x.*"), "finds")
    chosen = [found.where(F.col("kind") == k).dropDuplicates(["h"]).orderBy("h").limit(sample).collect() for k in TAGGED]
    discard(found)
    if missing := [k for k, own in zip(TAGGED, chosen) if not own]:
        warnings.warn(f"no document has personal data of these kinds to learn from: {', '.join(missing)}")
    return train([(r.text, [(r.kind, r.start, r.end)]) for own in chosen for r in own])


def find_personal_data(df: DataFrame, model: Tagger | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``base_spans``, the patterns' finds, and ``spans``, which adds the tagger's that overlap none of them.

    A span has a kind, a start and an end (exclusive), in characters. Null and empty
    texts have none. Columns named like an added one are replaced.
    """
    def compute(texts: pa.Array) -> list:
        texts = [t or "" for t in texts.to_pylist()]
        base = [pattern_spans(t) for t in texts]
        more = tagged_spans(model, texts) if model else [[] for _ in texts]
        every = [_with_tagged(b, m) for b, m in zip(base, more)]
        rows = lambda spans: [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]
        return [rows(base), rows(every)]

    span = "array<struct<kind:string,start:int,end:int>>"
    return map_text(df, compute, f"base_spans {span}, spans {span}", text, keep)
