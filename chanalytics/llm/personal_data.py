"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Strict patterns find the certain cases. Looser candidates (written-out addresses,
phone numbers without a plus sign, IPv6, numbers that look like cards) are judged by
labelers that look at shape, known names, context, borders and checksums.
Expectation-maximisation learns how reliable the labelers are from all candidates,
strict ones included, and a logistic classifier trained on the resulting
probabilities decides which candidates are added.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.weak_votes import fit_votes

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "email": re.compile(r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                        r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
}
# Words before a span that speak for its kind, and words that speak for a harmless number.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|client|address)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax|whatsapp)\b"),
}
_HARMLESS = re.compile(r"(?i)\b(?:version|build|isbn|order|page|serial|article|section|figure)\b")
# Frequent endings of domain names.
_TOP_DOMAINS = frozenset("com org net edu gov io de fr es uk it nl eu info".split())


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """Strict matches as (start, kind index, end), leftmost and without overlap within a kind."""
    spans, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        # Zeros go first: a part may have more digits than Python turns into a number.
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _loose_spans(text: str, certain: list[tuple[int, int, str]]) -> list[tuple[int, int, int]]:
    found = []
    if "at)" in text or "at]" in text:
        found += [(m.start(), 0, m.end()) for m in _LOOSE["email"].finditer(text)]
    if text.count(":") >= 7:
        found += [(m.start(), 1, m.end()) for m in _LOOSE["ip"].finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(_digits(m[0])) <= 19]
    found += [(m.start(), 3, m.end()) for m in _LOOSE["phone"].finditer(text)]
    kept, taken = [], sorted((start, end) for start, _, end in certain)
    at = 0
    for start, kind, end in sorted(found):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at == len(taken) or end <= taken[at][0]) and (not kept or kept[-1][2] <= start):
            kept.append((start, kind, end))
    return kept


def labeler_votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """Votes of the shape, gazetteer, context, border and checksum labelers on one candidate."""
    name, span = KINDS[kind], text[start:end]
    before = text[max(0, start - 40):start]
    digits = _digits(span)
    shape = {"email": "@" in span, "ip": span.count(".") == 3 or span.count(":") == 7,
             "card": len(digits) in (15, 16), "phone": span[0] in "+("}[name]
    known = 0
    if name == "email":
        known = 1 if re.split(r"[^A-Za-z0-9]+", span.rstrip(")]"))[-1].lower() in _TOP_DOMAINS else -1
    elif name == "card":
        known = 1 if digits[0] in "3456" else -1
    context = 1 if _CONTEXT[name].search(before) else -1 if _HARMLESS.search(before) else 0
    glued = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    check = 0
    if name == "card":
        check = 1 if passes_luhn(digits) else -1
    elif name == "phone":
        check = 1 if 10 <= len(digits) <= 15 else -1
    return (1 if shape else -1, known, context, -1 if glued else 1, check)


_CANDIDATE = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                        ("certain", pa.bool_()), ("pattern", pa.string())])
_COLUMNS = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
            "candidates array<struct<kind: string, first: bigint, last: bigint, certain: boolean, pattern: string>>")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per document: counts and digest of the certain spans, and all candidates with their votes.

    A null text is empty. Spans count code points, their end exclusive.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                certain = certain_spans(text)
                loose = _loose_spans(text, certain)
                digest = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in certain)
                sure = set(certain)
                candidates = [
                    {"kind": KINDS[kind], "first": start, "last": end, "certain": (start, kind, end) in sure,
                     "pattern": ",".join(map(str, (kind, *labeler_votes(text, start, kind, end))))}
                    for start, kind, end in sorted(certain + loose)]
                rows.append((*(sum(k == kind for _, k, _ in certain) for kind in range(4)),
                             hashlib.sha256(digest.encode()).hexdigest(), candidates))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string(), pa.list_(_CANDIDATE)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "candidates"])

    return docs.select("doc_id", "text").mapInArrow(run, _COLUMNS)


def train_span_classifier(patterns: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability that spans of each pattern (kind, then votes) are personal data.

    The labelers' votes, whose reliabilities are estimated for each kind, give soft labels; a
    logistic regression on kind and votes, fitted by Newton steps with a small ridge, smooths them.
    """
    labels = np.zeros(len(patterns))
    for kind in np.unique(patterns[:, 0]):
        own = patterns[:, 0] == kind
        labels[own] = fit_votes(patterns[own, 1:], counts[own])
    kinds = patterns[:, :1] == np.arange(len(KINDS))
    x = np.hstack([kinds, patterns[:, 1:] == 1, patterns[:, 1:] == -1]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - labels)) + w
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def classify(found: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Add ``spans``: the certain candidates and those the classifier accepts, as kind:start:end.

    ``found`` is read twice, so pass a stored table. Only counts of distinct
    patterns, of which there are under a thousand, reach the driver.
    """
    rows = found.select(F.explode("candidates.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted = []
    if rows:
        patterns = np.array([[int(v) for v in row["pattern"].split(",")] for row in rows])
        chance = train_span_classifier(patterns, np.array([row["count"] for row in rows], float))
        accepted = [row["pattern"] for row, p in zip(rows, chance) if p >= threshold]
    chosen = F.filter("candidates", lambda c: c["certain"] | c["pattern"].isin(accepted))
    spans = F.transform(chosen, lambda c: F.concat_ws(":", c["kind"], c["first"], c["last"]))
    return found.withColumn("spans", F.array_join(spans, ","))
