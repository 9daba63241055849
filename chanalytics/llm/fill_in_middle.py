"""Rearrange texts for fill-in-the-middle training.

A text is cut into units, each a word with the white space before it (white space at
the end is a unit too). Two cuts fall between units, and the three parts are written
out of order behind markers, so that a model learns to fill in the middle. Everything
random comes from a hash of the document's id, so a repeated task gives the same text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

# One match keeps the end of every unit. The bound is for the matcher's memory: a text with
# more units takes a further match from where the last one ended.
UNITS_PER_MATCH = 1_000_000
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++){0,%d}+" % UNITS_PER_MATCH)


def unit_ends(text: str) -> list[int]:
    """Where each unit ends, in code points."""
    match = _UNITS.match(text)
    ends = match.ends(1)
    while match.end() < len(text):
        match = _UNITS.match(text, match.end())
        ends += match.ends(1)
    return ends


def rearrange(text: str, doc_id: int | None, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, length of prefix and middle, and the new text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut_a, cut_b, plain, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    ends = unit_ends(text)
    n = len(ends)
    if not text or plain % 100 >= PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, last = sorted((cut_a % (n + 1), cut_b % (n + 1)))
    begin, end = (ends[k - 1] if k else 0 for k in (first, last))
    prefix, middle, suffix = PREFIX + text[:begin], text[begin:end], SUFFIX + text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", begin, end - begin, suffix + prefix + MIDDLE + middle
    return n, "psm", begin, end - begin, prefix + suffix + MIDDLE + middle


_ROWS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def transform(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Per document (doc_id, text) the text to train on.

    ``form`` is ``plain`` for texts left as they are (half of them, and all that are empty
    or hold a marker), else ``spm`` or ``psm`` for the order of suffix, prefix and middle.
    A null text counts as empty. Rows that share an id are cut at the same draws; a missing
    id has draws of its own. Other columns are left out.
    """

    def run(batches):
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows = [rearrange(text.as_py() or "", doc_id, seed)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _ROWS)


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    # Texts with markers are left plain, so the three markers here are the only ones.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
