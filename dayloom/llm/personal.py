"""Personal data in text: rules find addresses and numbers, and a skip-chain
conditional random field extends their labels to tokens that the rules miss.

The field's nodes are the tokens of a document that hold a digit or an ``@``; a
number written with spaces is one.
Neighbouring ones are linked, and so are distant ones that repeat or resemble
each other, such as a telephone number with and without its country code (Sutton
and McCallum, "Collective Segmentation and Labeling of Distant Entities", 2004).
Loopy belief propagation then makes the labels of linked tokens agree.  The
potentials are fitted piecewise, from counts over rule-labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed; a label of 0 is none of them.
KINDS = ("email", "ip", "card", "phone")
#: Feature values that a model keeps, the most frequent ones.
MODEL_FEATURES = 50_000
#: Messages have settled once none changes by more than this; loops may keep some from it.
SETTLED, MOST_ROUNDS = 1e-3, 200

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERED = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_PART = re.compile(r"[0-9-]+")
_SPACED = re.compile(r"\+?[0-9][0-9\x20()-]*")
_GAP = frozenset("\x20\x09\x0a\x0b\x0c\x0d")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and start.  Within a kind,
    matches are leftmost and do not overlap; one that fails its check is dropped."""
    found, after = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            after = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", match.start(), match.end()))
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", match.start(), match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(match[0])) <= 15:
            found.append(("phone", match.start(), match.end()))
    return found


@dataclass
class Nodes:
    """The numbered tokens of a text with what the potentials look at."""

    spans: list[tuple[int, int]]
    features: list[tuple[str, str]]
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]  # each mention and the one before it
    mentions: list[list[int]]  # all nodes of each number or address that recurs


def find_nodes(text: str) -> Nodes:
    nodes, last, alike, found = Nodes([], [], [], [], []), 0, {}, []
    for match in _NUMBERED.finditer(text):
        start = match.start()
        while start > last and text[start - 1] not in _GAP:
            start -= 1
        token = text[start : match.end()].strip(".,;:!?\"'()[]{}<>*#$%&|")
        before = text[max(last, start - 40) : start].split()
        at = text.index(token, start) if token else start
        first = found[-1][0] if found else at
        if found and not before and _PART.fullmatch(token) and text[found[-1][1] : at] in (" ", " (", ") ") and at + len(token) - first <= 40 and _SPACED.fullmatch(text, first, at) and len(_digits(text[first : at + len(token)])) <= 19:
            found[-1] = (first, at + len(token), found[-1][2])
        else:
            found.append((at, at + len(token), before))
        last = match.end()
    for here, (start, end, before) in enumerate(found):
        token = text[start:end]
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", token))[:60]
        nodes.spans.append((start, end))
        nodes.features.append((f"shape {shape}", f"before {before[-1].lower()[:30] if before else ''}"))
        if here and not before:
            nodes.chain.append((here - 1, here))
        # Numbers are alike if they end in the same seven digits, addresses if they are equal.
        digits = _digits(token)
        key = token.lower() if "@" in token else digits[-7:] if len(digits) >= 7 else ""
        if key:
            alike.setdefault(key, []).append(here)
    nodes.mentions = [same for same in alike.values() if len(same) > 1]
    nodes.skips = [pair for same in nodes.mentions for pair in zip(same, same[1:])]
    return nodes


def _labels(nodes: Nodes, spans: list[tuple[str, int, int]]) -> list[int]:
    labels, ordered, k = [], sorted(spans, key=lambda x: x[1]), 0
    for start, end in nodes.spans:
        while k < len(ordered) and ordered[k][2] <= start:
            k += 1
        labels.append(KINDS.index(ordered[k][0]) + 1 if k < len(ordered) and ordered[k][1] < end else 0)
    return labels


@dataclass(frozen=True)
class PersonalModel:
    """Logarithmic potentials: per feature value, of a chain link, of a skip link."""

    features: dict[str, np.ndarray]
    prior: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, nodes: Nodes, labels: list[int]) -> np.ndarray:
        """Label probabilities of each node, those in a rule's span held fixed.
        All mentions of one thing are linked to a node that they share, which has
        a rule's label if any of them has, so that distance does not weaken it."""
        own = np.array([self.prior + sum(self.features.get(f, 0 * self.prior) for f in features) for features in nodes.features])
        count = len(own)
        own = np.concatenate([own, np.tile(self.prior, (len(nodes.mentions), 1))])
        labels = labels + [next((labels[k] for k in same if labels[k]), 0) for same in nodes.mentions]
        shared = [(k, count + at) for at, same in enumerate(nodes.mentions) for k in same]
        fixed = np.flatnonzero(labels)
        own[fixed] = -1e6  # more than any number of mentions can outweigh
        own[fixed, np.array(labels)[fixed]] = 0.0
        links = np.array(nodes.chain + shared, int).reshape(-1, 2)
        tables = np.concatenate([np.tile(self.chain, (len(nodes.chain), 1, 1)), np.tile(self.skip, (len(shared), 1, 1))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(MOST_ROUNDS if len(links) else 0):
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            change = 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True) - messages)
            messages = messages + change
            belief = own.copy()
            np.add.at(belief, target, messages)
            if np.abs(change).max() <= SETTLED:
                break
        belief = belief[:count]
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labels by feature value and of label pairs by kind of link."""
    for batch in batches:
        counts: dict[tuple[str, int, int], int] = {}
        for text in (x.as_py() or "" for x in batch.column(0)):
            nodes = find_nodes(text)
            labels = _labels(nodes, rule_spans(text)) if nodes.spans else []
            seen = [(f, 0, y) for features, y in zip(nodes.features, labels) for f in ("", *features)]
            seen += [(name, labels[a], labels[b]) for name, links in (("chain", nodes.chain), ("skip", nodes.skips)) for a, b in links]
            for x in seen:
                counts[x] = counts.get(x, 0) + 1
        keys = list(zip(*counts)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32()), pa.array(counts.values(), pa.int64())],
            names=["what", "a", "b", "n"],
        )


def fit_personal(docs: DataFrame, text: str = "text", sample_rows: int = 50_000, seed: int = 7) -> PersonalModel:
    """Potentials from about ``sample_rows`` documents, labelled by the rules.
    An empty table gives a model that adds nothing."""
    total = docs.count()
    drawn = docs.select(text).sample(min(1.0, sample_rows / max(total, 1)), seed)
    counts = drawn.mapInArrow(_evidence, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    labels = len(KINDS) + 1
    sums = [F.sum(F.when(F.col("b") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(labels)]
    values = counts.where("what not in ('chain', 'skip')").groupBy("what").agg(F.sum("n").alias("n"), *sums).orderBy(F.desc("n"), "what").limit(MODEL_FEATURES)
    by_value = {r["what"]: np.array([r[f"n{k}"] for k in range(labels)], float) for r in values.collect()}
    prior = by_value.pop("", np.array([1.0] + [0.0] * len(KINDS))) + 0.1
    prior /= prior.sum()
    # Before any evidence, neighbours are independent and half of all alike tokens agree.
    tables = {"chain": 10 * np.outer(prior, prior), "skip": 10 * np.outer(prior, prior) + 10 * np.diag(prior)}
    for row in counts.where("what in ('chain', 'skip')").collect():  # 50 rows at most
        tables[row["what"]][row["a"], row["b"]] += row["n"]
    lift = lambda n: np.log((n + n.T) / (n + n.T).sum() / np.outer((n + n.T).sum(0), (n + n.T).sum(0)) * (n + n.T).sum() ** 2)
    features = {f: np.log((n + prior) / (n.sum() + 1) / prior) for f, n in by_value.items()}
    return PersonalModel(features, np.log(prior), lift(tables["chain"]), lift(tables["skip"]))


def find_personal(model: PersonalModel, text: str, least: float = 0.9) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, by_rule)`` by kind and start.  The field's own spans
    do not overlap a rule's and have a probability of ``least`` at least."""
    nodes = find_nodes(text)
    if not nodes.spans:
        return []
    spans = rule_spans(text)
    found = [(*span, True) for span in spans]
    labels = _labels(nodes, spans)
    if not all(labels):
        for node, chances in enumerate(model.marginals(nodes, labels)):
            label = int(chances[1:].argmax()) + 1
            start, end = nodes.spans[node]
            if not labels[node] and chances[label] >= least and start < end:
                found.append((KINDS[label - 1], start, end, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))


def personal_spans(model: PersonalModel, text: Column) -> Column:
    """Array of ``kind, start, end, by_rule`` for the personal data in a text;
    empty for a null text."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "by_rule")
        return pa.array([[dict(zip(names, x)) for x in find_personal(sent.value, t.as_py() or "")] for t in texts], _SPANS)

    return spans(text)


def _redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, last = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda x: x[1]):
        if end > last:
            parts += [text[last : max(last, start)], f"<{kind}>"]
            last = end
    return "".join(parts) + text[last:] if parts else text


def redact(model: PersonalModel, text: Column) -> Column:
    """The text with the personal data that :func:`personal_spans` finds
    replaced by its kind in angle brackets.  Of overlapping spans, the part not
    yet replaced goes too.  A null text stays null."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([t and _redacted(t, find_personal(sent.value, t)) for t in (x.as_py() for x in texts)], pa.string())

    return redacted(text)
