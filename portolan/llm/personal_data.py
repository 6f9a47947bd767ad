"""Personal data found by weak supervision: labelers vote, their reliability is estimated, a classifier decides.

Well-formed addresses, card and phone numbers are always reported. Looser candidates (a
spelt-out "at", a phone number without its country code, a card number set with dots) are
voted on, along with the well-formed ones, by labelers for form, gazetteer, context and
surroundings. Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and a logistic regression trained on the resulting probabilities
decides by what can be seen of a span. Only counts of vote and feature patterns, whose
number is fixed, leave the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import shared_dir

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{2,63}){1,4}", re.I),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9.])"),
    "phone": re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
_DIGIT = re.compile("[0-9]")
# Common top-level domains; first digits of card numbers by issuer.
_DOMAINS = frozenset("com org net edu gov io co info eu de fr es it uk nl us ca ch at pl se jp cn in br ru au".split())
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|3[068]|6011|65|62")
_CUES = {
    "email": re.compile(r"mail|contact|write|reach|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login|adresse", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|ruf|llama|appel", re.I),
}
_COUNTER_CUES = re.compile(r"version|isbn|invoice|order|part no|serial|section|release|bestell", re.I)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def well_formed(text: str) -> list[Span]:
    """Addresses and numbers in their usual form, by start, then kind; offsets in code points.

    Matches of a kind are leftmost and don't overlap; one that fails its check of value or
    length is dropped without a look inside it."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at)
        start = at
        while start > last and _LOCAL_PART.match(text, start - 1, start):
            start -= 1
        if host and start < at:
            last = host.end()
            found.append(Span(start, 0, last))
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str, sure: list[Span]) -> list[Span]:
    """Looser forms that overlap nothing well-formed and not each other."""
    found: list[Span] = []
    for kind, pattern in _LOOSE.items():
        if kind == "email" and "at" not in text.lower() or kind != "email" and not _DIGIT.search(text):
            continue
        for m in pattern.finditer(text):
            if kind == "card" and not _luhn("".join(_DIGIT.findall(m[0]))):
                continue
            if all(m.end() <= s.start or m.start() >= s.end for s in (*sure, *found)):
                found.append(Span(m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def votes_and_features(text: str, span: Span, sure: bool) -> tuple[str, str]:
    """A letter per labeler (y for personal, n for not, - for no opinion), and what can be seen of the span."""
    kind, found = KINDS[span.kind], text[span.start : span.end]
    digits = "".join(_DIGIT.findall(found))
    known = {
        "email": lambda: re.split(r"[^A-Za-z0-9]+", found.strip(")] "))[-1].lower() in _DOMAINS,
        "ip": lambda: max(map(int, found.split("."))) > 20,
        "card": lambda: bool(_ISSUERS.match(digits)),
        "phone": lambda: digits[-10:-9] not in ("", "0", "1"),
    }[kind]()
    around = text[max(0, span.start - 40) : span.start] + " " + text[span.end : span.end + 20]
    context = "n" if _COUNTER_CUES.search(around) else "y" if _CUES[kind].search(around) else "-"
    glued = text[max(0, span.start - 1) : span.start].isalnum() or text[span.end : span.end + 1].isalnum()
    votes = ("y" if sure else "-") + ("y" if known else "n") + context + ("n" if glued else "y")
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", found))))[:4]
    return votes, f"{kind} {min(len(digits), 20)} {marks} {context}{'glued' if glued else ''}"


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> tuple[np.ndarray, dict[str, float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns how often each labeler votes y, n and - on personal data and on other text
    (labelers x 2 x 3), and each pattern's probability of being personal data."""
    names, counts = list(patterns), np.array(list(patterns.values()), float)
    if not names:
        return np.zeros((0, 2, 3)), {}
    cast = np.array([["yn-".index(v) for v in name] for name in names])
    personal = np.array([0.9 if name.count("y") > 2 * name.count("n") else 0.2 for name in names])
    for _ in range(rounds):
        weight = np.stack([1 - personal, personal]) * counts
        table = np.stack([[np.bincount(column, w, 3) + 0.5 for w in weight] for column in cast.T])
        table /= table.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        logs = np.log(share)[:, None] + sum(np.log(table[i][:, column]) for i, column in enumerate(cast.T))
        personal = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return table, dict(zip(names, personal.tolist()))


def classifier(rows: list[tuple[str, float, int]], steps: int = 500) -> dict[str, float]:
    """Probabilities by feature pattern, from a logistic regression over (features, probability, count) rows."""
    words = sorted({w for features, _, _ in rows for w in _parts(features)})
    number = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(rows), len(words) + 1))
    x[:, -1] = 1
    for i, (features, _, _) in enumerate(rows):
        x[i, [number[w] for w in _parts(features)]] = 1
    target, count = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], float)
    count /= max(1.0, count.sum())
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 2.0 * (x.T @ (count * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-5 * w)
    return {features: float(p) for (features, _, _), p in zip(rows, 1 / (1 + np.exp(-x @ w)))}


def _parts(features: str) -> list[str]:
    kind, *rest = features.split(" ")
    return [kind, *(f"{kind} {i} {part}" for i, part in enumerate(rest))]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of personal data in every whole text, one row per document.

    Returns the id, ``sure`` (well-formed spans) and ``spans`` (these and what the
    classifier adds), both arrays of ``kind``, ``start``, ``end`` by start, then kind, in
    code points with the end exclusive. Null and empty texts have none; repeated rows are
    each searched; other columns are not read."""
    shared_dir(docs.sparkSession)
    slim = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    span = "struct<kind:string,start:bigint,end:bigint,votes:string,features:string,sure:boolean>"

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                sure = well_formed(text)
                every = [(s, True) for s in sure] + [(s, False) for s in candidates(text, sure)]
                seen = [(s, *votes_and_features(text, s, known), known) for s, known in sorted(every)]
                rows.append([dict(kind=KINDS[s.kind], start=s.start, end=s.end, votes=v, features=f, sure=k) for s, v, f, k in seen])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string()), ("features", pa.string()), ("sure", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_col, "found"])

    held = slim.mapInArrow(searched, f"`{id_col}` {slim.schema[0].dataType.simpleString()}, found array<{span}>").checkpoint()
    patterns = held.select(F.inline("found")).groupBy("votes", "features").count().collect()
    votes: dict[str, int] = {}
    for row in patterns:
        votes[row.votes] = votes.get(row.votes, 0) + row["count"]
    _, likely = reliabilities(dict(sorted(votes.items())))
    rows = sorted((row.features, likely[row.votes], row["count"]) for row in patterns)
    private = [features for features, p in classifier(rows).items() if p > 0.5] if rows else []
    kept = F.filter("found", lambda s: s["sure"] | s["features"].isin(private)) if private else F.filter("found", lambda s: s["sure"])

    def plain(spans):
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return held.select(id_col, plain(F.filter("found", lambda s: s["sure"])).alias("sure"), plain(kept).alias("spans"))
