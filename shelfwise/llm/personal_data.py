"""Finding and masking personal data and secrets.

Exact patterns find e-mail and IP addresses, payment cards and phone numbers.
A semi-Markov conditional random field adds what they miss: it scores whole
candidate spans, up to LONGEST tokens, by their shape and surroundings, and
dynamic programming picks the best set of spans that do not overlap, with
their kinds. It learns from spans that rules label in a sample of the texts,
and generalises to other spellings of them: quoted secrets are also shown to
it without their quotes, as they stand in addresses and settings.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices
from shelfwise.sources.catalog import materialize

KINDS = ["email", "ip", "card", "phone", "secret"]
LONGEST = 16
CONTEXT = 40  # characters read around a digit, @ or secret's name

# Training examples: pieces of windows with each kind of span, and with none.
EXAMPLES = {**dict.fromkeys(KINDS, 100), "none": 400}
PIECE, STEP = 600, 300  # characters; every span of up to STEP is whole in a piece

_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key)["']?\s*[=:]\s*["']([^"'\s]{12,200})["']""")
# A name that secrets are given under, up to where the value begins.
_SECRET_NAME = re.compile(r"""(?i)(?:token|secret|password|passwd|api[_-]?key)["']?\s*[=:]\s*["']?""")
_TOKEN = re.compile(r"[^\W_]+|\S")
_MARK = re.compile("[0-9@]")
_RUN = re.compile(r"\S*")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the exact patterns, leftmost first and without
    overlaps within a kind, sorted by kind and place. Matches that fail their
    check are dropped: IP parts are at most 255, cards have 16 to 19 digits
    and a valid check digit, phone numbers 8 to 15 digits."""
    spans = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and _EMAIL_NAME.match(text, start - 1):
            start -= 1
        found = _EMAIL_HOST.match(text, at) if start < at else None
        if found:
            end = found.end()
            spans.append(("email", start, end))
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))
    if "." in text:
        for found in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
                spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = re.sub("[ -]", "", found[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans


class SpanModel:
    """Weights of span features for each kind of span."""

    def __init__(self, index: dict[str, int], weights: np.ndarray):
        self.index, self.weights = index, weights

    def score(self, features: list[list[str]]) -> np.ndarray:
        """Spans by kinds; what was never seen in training counts as nothing."""
        known = [[self.index[f] for f in span if f in self.index] for span in features]
        return np.array([self.weights[ids].sum(axis=0) for ids in known]).reshape(-1, len(KINDS))


def windows(text: str, known: list[tuple[str, int, int]] = ()) -> list[tuple[int, int]]:
    """Stretches around digits, @ and the values of named secrets, where
    entities can be. What lies in known spans opens none, but what follows
    them does, also without white space between."""
    hits = [(m.start(), m.end()) for m in _secret_names(text, 0, len(text))]
    inside = sorted((start, end) for _, start, end in known)
    at = place = 0
    while hit := _MARK.search(text, place):
        while at < len(inside) and inside[at][1] <= hit.start():
            at += 1
        if at < len(inside) and inside[at][0] <= hit.start():
            place = inside[at][1]
        else:
            place = _RUN.match(text, hit.start()).end()
            hits.append((hit.start(), place))
    found: list[tuple[int, int]] = []
    run = 0
    for first, last in sorted(hits):
        if last >= run:
            run = _RUN.match(text, last).end()
        start, end = max(0, first - CONTEXT), min(len(text), run + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def _secret_names(text: str, start: int, end: int) -> list[re.Match]:
    lower = text[start:end].lower()
    if not any(word in lower for word in ("token", "secret", "passw", "api")):
        return []
    return list(_SECRET_NAME.finditer(text, start, end))


def candidate_spans(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]], list[list[str]]]:
    """The tokens of a window, its candidate spans as (first, last + 1) token
    numbers, ordered by their last token, and their features. Spans hold a
    digit or @, or begin where the value of a named secret does."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    words = [text[a:b].lower() for a, b in tokens]
    marked = np.cumsum([0, *(w == "@" or any(map(str.isdigit, w)) for w in words)])
    values = {m.end() for m in _secret_names(text, start, end)}
    named = [a in values for a, _ in tokens]
    keys, key = [], ""
    for i, word in enumerate(words):
        keys.append(key if i and words[i - 1] in "\"'=:" else None)
        if word not in "\"'=:":
            key = word
    spans, features = [], []
    for last in range(1, len(tokens) + 1):
        for first in range(max(0, last - LONGEST), last):
            if marked[last] == marked[first] and not named[first] or words[first] in ",;:=\"'" or words[last - 1] in ",;:.=\"'":
                continue
            spans.append((first, last))
            features.append(_features(text[tokens[first][0]:tokens[last - 1][1]], words, first, last, keys[first]))
    return tokens, spans, features


def _features(span: str, words: list[str], first: int, last: int, key: str | None) -> list[str]:
    """key is the word before the quotes and signs that lead to a value."""
    digits = sum(map(str.isdigit, span))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", span))
    short = re.sub(r"(?:a9+)+a?|(?:9+a)+9*", "x", shape) if digits > 3 else shape
    before, after = words[first - 1] if first else "", words[last] if last < len(words) else ""
    size = f"{min(len(span), 60) // 4}"
    return ["bias", "shape " + re.sub("9+", "9", shape)[:40], "exact " + shape[:40], "short " + short[:40] + size,
            f"digits {min(digits, 20)} {len(span) - digits > 0}",
            "before " + (before if not before.isalpha() else "word"), "after " + (after if not after.isalpha() else "word"),
            "no key" if key is None else "key " + key,
            f"card {digits} {_luhn(re.sub('[^0-9]', '', span))}" if digits > 12 else "few digits"]


def best_spans(tokens: list, spans: list, scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The spans (kind, first, last + 1) with the highest total score, of
    those that do not overlap. Text outside spans scores 0."""
    total, choice = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
    kinds, gains = scores.argmax(axis=1), scores.max(axis=1)
    at = 0
    for last in range(1, len(tokens) + 1):
        total[last] = total[last - 1]
        while at < len(spans) and spans[at][1] == last:
            first = spans[at][0]
            if total[first] + gains[at] > total[last]:
                total[last], choice[last] = total[first] + gains[at], (int(kinds[at]), first, last)
            at += 1
    found, last = [], len(tokens)
    while last > 0:
        if choice[last]:
            found.append(choice[last])
            last = choice[last][1]
        else:
            last -= 1
    return found[::-1]


def _labelled(text: str) -> list[tuple[str, int, int]]:
    return base_spans(text) + [("secret", *m.span(1)) for m in _SECRET.finditer(text)]


def _unquoted(text: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text without the quotes around named secrets, and its spans."""
    parts, spans, at, size = [], [], 0, 0
    for found in _SECRET.finditer(text):
        parts += [text[at:found.start(1) - 1], found[1]]
        size += found.start(1) - 1 - at + len(found[1])
        spans.append(("secret", size - len(found[1]), size))
        at = found.end(1) + 1
    text = "".join([*parts, text[at:]])
    return text, base_spans(text) + spans


def fit(texts: list[str], rounds: int = 8, rate: float = 0.3) -> SpanModel:
    """Maximise the likelihood of rule-labelled spans in windows of text."""
    index: dict[str, int] = {}
    examples = []
    for text, spans in [(text, _labelled(text)) for text in texts] + [_unquoted(text) for text in texts if _SECRET.search(text)]:
        labels = {(a, b): KINDS.index(kind) for kind, a, b in spans}
        tokens, spans, features = candidate_spans(text, 0, len(text))
        truth = [labels.get((tokens[a][0], tokens[b - 1][1]), -1) for a, b in spans]
        ids = np.array([[index.setdefault(f, len(index)) for f in span] for span in features], np.int64)
        if spans:
            examples.append((len(tokens), np.array(spans), np.array(truth), ids))
    weights = np.zeros((len(index) + 1, len(KINDS)))
    weights[index.get("bias", -1)] = -2
    for turn in range(rounds):
        for n, spans, truth, ids in examples:
            step = -_span_probabilities(n, spans, weights[ids].sum(axis=1))
            step[truth >= 0, truth[truth >= 0]] += 1
            np.add.at(weights, ids, rate / (1 + turn) * step[:, None, :])
    return SpanModel(index, weights)


def _span_probabilities(n: int, spans: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """How likely each span and kind is, over all ways to choose spans that
    do not overlap: sums from the left and from the right."""
    whole = np.logaddexp.reduce(scores, axis=1)
    left, right = np.zeros(n + 1), np.zeros(n + 1)
    by_last = np.searchsorted(spans[:, 1], np.arange(n + 2))
    order = np.argsort(spans[:, 0], kind="stable")
    by_first = np.searchsorted(spans[order, 0], np.arange(n + 1))
    for i in range(1, n + 1):
        own = slice(by_last[i], by_last[i + 1])
        left[i] = np.logaddexp.reduce(np.append(left[spans[own, 0]] + whole[own], left[i - 1]))
    for i in range(n - 1, -1, -1):
        own = order[by_first[i]:by_first[i + 1]]
        right[i] = np.logaddexp.reduce(np.append(right[spans[own, 1]] + whole[own], right[i + 1]))
    return np.exp(scores + (left[spans[:, 0]] + right[spans[:, 1]] - left[n])[:, None])


def find_spans(text: str, base: list[tuple[str, int, int]], model: SpanModel,
               threshold: float = 3.0) -> list[tuple[str, int, int]]:
    """The exact patterns' spans, and what the model adds: spans that overlap
    none of these and score at least `threshold`. Quoted values of named
    secrets that it leaves out are added last."""
    found = windows(text, base)
    added = []
    for start, end in found:
        near = [(s, e) for _, s, e in base if s < end and e > start]
        tokens, spans, features = candidate_spans(text, start, end)
        free = [i for i, (first, last) in enumerate(spans)
                if all(tokens[last - 1][1] <= s or e <= tokens[first][0] for s, e in near)]
        if not free:
            continue
        spans, scores = [spans[i] for i in free], model.score([features[i] for i in free])
        for kind, first, last in best_spans(tokens, spans, scores - threshold):
            added.append((KINDS[kind], tokens[first][0], tokens[last - 1][1]))
    known = base + added
    added += [("secret", *m.span(1)) for start, end in found for m in _SECRET.finditer(text, start, end)
              if all(m.end(1) <= s or e <= m.start(1) for _, s, e in known)]
    return sorted(base + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def train(docs: DataFrame, text_col: str = "text", examples: dict[str, int] = EXAMPLES) -> SpanModel:
    """Fit the model on different pieces of windows from all texts: for each
    kind as many that hold it as `examples` says, and as many without any
    ("none"), or all if there are fewer. So rare kinds are learned as well as
    common ones. The pieces are drawn by hash."""
    return fit(draw_examples(docs, text_col, examples))


def draw_examples(docs: DataFrame, text_col: str, examples: dict[str, int]) -> list[str]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        drawn: dict[str, set[tuple[int, str]]] = {kind: set() for kind in examples}
        for batch in text_slices(batches, "text"):
            pieces = {text[i:min(i + PIECE, b)] for text in batch["text"].to_pylist() if text
                      for a, b in windows(text) for i in range(a, max(a + 1, b - PIECE + STEP), STEP)}
            for piece in pieces:
                place = xxhash.xxh3_64_intdigest(piece) >> 1
                for kind in {kind for kind, _, _ in _labelled(piece)} or {"none"}:
                    drawn[kind].add((place, piece))
            # The first of all texts are among the first of each task.
            drawn = {kind: set(heapq.nsmallest(examples[kind], found)) for kind, found in drawn.items()}
        rows = [(kind, *row) for kind, found in drawn.items() for row in found]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))],
                                         ["kind", "place", "text"])

    found = materialize(docs.select(F.col(text_col).alias("text"))
                        .mapInArrow(cut, "kind string, place long, text string").distinct())
    drawn = {tuple(row) for kind, wanted in examples.items() for row in
             found.filter(F.col("kind") == kind).select("place", "text").orderBy("place", "text").limit(wanted).collect()}
    return [text for _, text in sorted(drawn)]


def tag_documents(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, base, found, masked) for every whole text: the spans of the
    exact patterns, all spans, and the text with every span replaced by its
    kind in brackets. Spans are (kind, start, end) in characters. A null text
    is treated as empty. Ids are carried along as they are."""
    state = docs.sparkSession.sparkContext.broadcast((model.index, model.weights))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanModel(*state.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_slices(batches, "text"):
            base, found, masked = [], [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                exact = base_spans(text)
                spans = find_spans(text, exact, own)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in exact])
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                masked.append(mask(text, spans))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(base, kind), pa.array(found, kind), pa.array(masked, pa.string())],
                ["id", "base", "found", "masked"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(tag, f"id {docs.schema[id_col].dataType.simpleString()}, base {spans}, found {spans}, masked string")
            .withColumnRenamed("id", id_col))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
