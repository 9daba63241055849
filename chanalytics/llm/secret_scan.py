"""Secrets in texts: credentials in assignments, access keys and long hexadecimal strings.

Besides fixed patterns, the scan reads source and configuration syntax: it lexes
``name = literal`` pairs, follows names that are assigned to other names, and scores
each literal by how sensitive the names it reaches are.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ["assign", "access", "hex", "literal"]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r":=|=>|[=:]")
_NAME_CHARACTERS = string.ascii_letters + string.digits + "_.-"
# Possessive quantifiers read a literal of any length in one pass. A quoted one may have a
# prefix, three quotes, or a bracket and line ends before it.
_LITERAL = re.compile(
    r"""[ \t]*+(?:(?:[(\[{]\s*+)?+[bBfFrRuU]{0,2}+(?:\"{3}((?:[^"\\]++|\\(?s:.)|"(?!""))++)\"{3}"""
    r"""|'{3}((?:[^'\\]++|\\(?s:.)|'(?!''))++)'{3}|"((?:[^"\\\n]++|\\.)++)"|'((?:[^'\\\n]++|\\.)++)')"""
    r"""|([^\s"'`,;(){}\[\]<>]++))""")
_UNQUOTED = _LITERAL.groups
# What may follow the first name of a type before the value.
_REST_OF_TYPE = re.compile(r"[ \t]*+(?:[\[<][^\n=\]>]*+[\]>]++)?+[ \t]*+(?:\|[^\n=]*+)?+")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*", re.ASCII)

# Parts of names that hold secrets, with their weight.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
             "credentials": 0.9, "token": 0.8, "apikey": 1.0, "private": 0.5, "auth": 0.5, "key": 0.4,
             "access": 0.3, "signing": 0.4, "encryption": 0.4}
# Values that stand in for a secret.
PLACEHOLDERS = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|example|placeholder|your[-_ ].*"
                          r"|<.*|\$\{?.*|%\(?.*|https?:.*)$")


def name_weight(name: str) -> float:
    """How strongly a name suggests that its value is secret, 0 to 1."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0.0) for p in {*parts, "".join(parts[-2:]).lower()}))


def literal_weight(value: str) -> float:
    """How random a literal looks: its entropy as a share of 48 bits, at most 1."""
    if len(value) < 6 or " " in value or PLACEHOLDERS.match(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n * math.log2(n / len(value)) for n in counts.values())
    return min(1.0, entropy * len(value) / 48)


def _name_at_end(text: str) -> str:
    """The name that ends ``text``, before up to two quotes or brackets, blanks and a line end; empty if there is none."""
    text = text.removesuffix("\n").rstrip(" \t")
    for _ in range(2):
        text = text[:-1] if text.endswith(('"', "'", "]")) else text
    return text[len(text.rstrip(_NAME_CHARACTERS)):].lstrip(string.digits + ".-")


def assigned_secrets(text: str, threshold: float = 0.4) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    # Each assigned name, where its value stands, and the value itself if it may be another name.
    assigned: list[tuple[str, tuple[int, int], str | None]] = []
    at, typed = 0, False
    for op in _OPERATOR.finditer(text):
        if op.start() < at:
            continue
        # No name holds an operator, so each stretch of text is searched for a name only once.
        before, at = text[at:op.start()], op.end()
        if typed and op[0] == "=" and _REST_OF_TYPE.fullmatch(before):
            # ``name: type = value``: what was taken for the value is a type.
            name = assigned.pop()[0]
        else:
            name = _name_at_end(before)
        right = name and _LITERAL.match(text, op.end())
        typed = bool(right) and op[0] == ":" and right.lastindex == _UNQUOTED
        if right:
            span, at = right.span(right.lastindex), right.end()
            value = text[span[0]:span[1]]
            refers = right.lastindex == _UNQUOTED and _IDENTIFIER.fullmatch(value)
            assigned.append((name, span, value if refers else None))
    last = {name: (span, refers) for name, span, refers in assigned}
    values: dict[str, tuple[int, int]] = {}
    found = set()
    for name, span, refers in assigned:
        if refers in values:
            span = values[refers]
        else:
            # A constant may be defined further down, and by way of others.
            seen = {name}
            while refers in last and refers not in seen:
                seen.add(refers)
                span, refers = last[refers]
        values[name] = span
        if name_weight(name) * literal_weight(text[span[0]:span[1]]) >= threshold:
            found.add(span)
    return sorted(found)


def secret_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern matches and further literals, each as (start, kind index, end)."""
    base, more = [], []
    has_operator = "=" in text or ":" in text
    if has_operator:
        base += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base.sort()
    if has_operator:
        at = 0
        ends = [end for _, _, end in base]
        for start, end in assigned_secrets(text):
            while at < len(base) and ends[at] <= start:
                at += 1
            if at == len(base) or end <= base[at][0]:
                more.append((start, 3, end))
    return base, more


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) its secrets; a null text is empty.

    Returns counts of the pattern matches, the SHA-256 of their list and ``spans``:
    every find as kind:start:end in code points, end exclusive, sorted by start.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, more = secret_spans(text.as_py() or "")
                rows.append((*(sum(k == kind for _, k, _ in base) for kind in range(3)),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more))))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
