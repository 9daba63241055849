"""Text quality by weak supervision.

Several rules look at each text; every rule votes good, votes bad or abstains. The
rules' accuracies are unknown, so expectation-maximisation estimates them from how
the rules agree over all texts, and each text gets the probability that it is good.
Only counts of distinct vote patterns (at most 3 ** rules) reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.storage import frugal
from chanalytics.llm.text_arrays import Words, per_text, slices
from chanalytics.llm.weak_votes import fit_votes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_BYTES = np.arange(256)
_WORD_BYTES = ~np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8))
_SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0xC3)
_CHARACTER = (_BYTES & 0xC0) != 0x80
_SHOUTS = np.isin(_BYTES, np.frombuffer(b"!?", np.uint8))

# Frequent short words of English, French, German and Spanish; running text is full of them.
FUNCTION_WORDS = (
    "the of and to in is that it for was on as with by this are be from at not "
    "le la les de des du et un une que qui en dans pour par sur pas est au "
    "der die das und den dem von zu mit sich ein eine ist nicht auf für im "
    "el los las y en por con una del se lo al es su").split()

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_upper", "n_shouts", "n_function_words"]

# Each rule: a figure of the text, and from where on it speaks for a good or a bad text.
# In between, and where the figure has no meaning, the rule abstains.
RULES = {
    "length": "CASE WHEN n_words >= 50 THEN 1 WHEN n_words < 20 THEN -1 ELSE 0 END",
    "word_length": "CASE WHEN word_chars BETWEEN 3 * n_words AND 10 * n_words THEN 1 "
                   "WHEN word_chars > 15 * n_words OR word_chars < 2 * n_words THEN -1 ELSE 0 END",
    "symbols": "CASE WHEN 50 * n_symbols <= n_words THEN 1 WHEN 10 * n_symbols > n_words THEN -1 ELSE 0 END",
    "repeated_lines": "CASE WHEN n_dup_lines = 0 THEN 0 WHEN n_dup_lines >= 5 THEN -1 ELSE 0 END",
    "repeated_words": "CASE WHEN 50 * n_repeat_words <= n_words THEN 1 "
                      "WHEN 5 * n_repeat_words > n_words THEN -1 ELSE 0 END",
    "capitals": "CASE WHEN 7 * n_upper <= n_letters THEN 1 WHEN 3 * n_upper > n_letters THEN -1 ELSE 0 END",
    "shouting": "CASE WHEN 50 * n_shouts <= n_words THEN 1 WHEN 10 * n_shouts > n_words THEN -1 ELSE 0 END",
    "function_words": "CASE WHEN 10 * n_function_words >= n_words THEN 1 "
                      "WHEN 50 * n_function_words < n_words THEN -1 ELSE 0 END",
}


def _function_word_hashes() -> np.ndarray:
    return np.unique(Words([" ".join(FUNCTION_WORDS).encode()], _WORD_BYTES).hashes())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    known = _function_word_hashes()
    out = np.zeros((len(texts), len(FEATURES)), np.int64)
    for first, last in slices(texts):
        w = Words(texts[first:last], _WORD_BYTES)

        def count(mask):
            inner = mask[w.data]
            total = np.append(0, np.cumsum(inner))
            return total[w.text_start[1:] - 1] - total[w.text_start[:-1]]

        hashes = w.hashes()
        runs, at = w.runs(hashes, REPEAT_WINDOW)
        key = runs ^ (w.owner[at].astype(np.uint64) << np.uint64(40)) if len(at) else runs
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        repeated = at[times[which] > 1] if len(at) else at
        change = np.zeros(len(hashes) + REPEAT_WINDOW + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + REPEAT_WINDOW, -1)
        covered = np.cumsum(change)[:len(hashes)] > 0
        rows = out[first:last]
        rows[:, 0] = w.count
        rows[:, 1] = count(_WORD_BYTES & _CHARACTER)
        rows[:, 2] = count(_SYMBOLS)
        rows[:, 3] = [_repeated_lines(t) for t in texts[first:last]]
        rows[:, 4] = per_text(covered, w.owner, w.n_texts)
        rows[:, 5] = count(_LETTER)
        rows[:, 6] = count(_UPPER)
        rows[:, 7] = count(_SHOUTS)
        rows[:, 8] = per_text(np.isin(hashes, known), w.owner, w.n_texts)
    return out


def measure(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the column ``key`` and ``FEATURES``; a null text counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in FEATURES) + ">")
    def figures(text: pa.Array) -> pa.Array:
        table = text_features([t or b"" for t in text.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], FEATURES)

    # Spark would measure a text again for every filter on its figures, in a further Python worker, if it were free to.
    once = figures.asNondeterministic()
    return docs.select(key, once(F.col("text").cast("binary")).alias("figures")).select(key, "figures.*")


def _votes() -> Column:
    return F.concat_ws(",", *(F.expr(rule).cast("string") for rule in RULES.values()))


def learn_votes(measured: DataFrame) -> DataFrame:
    """``(votes, p_good)``: for each pattern of votes the probability that such a text is good."""
    with frugal(measured.sparkSession):
        counted = measured.groupBy(_votes().alias("votes")).count().collect()
    rows = []
    if counted:
        votes = np.array([[int(v) for v in row["votes"].split(",")] for row in counted])
        p_good = fit_votes(votes, np.array([row["count"] for row in counted], float))
        rows = [(row["votes"], float(p)) for row, p in zip(counted, p_good)]
    return measured.sparkSession.createDataFrame(rows, "votes string, p_good double")


def judge(measured: DataFrame, threshold: float = 0.5, learned: DataFrame | None = None) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to measured documents.

    Texts under 20 words, or with over 30 % of their words in repeated 8-word
    windows, fail outright; others are kept if ``p_good`` reaches ``threshold``.
    Without ``learned`` votes, ``measured`` is read twice, so pass a stored table.
    """
    table = learn_votes(measured) if learned is None else learned
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.withColumn("votes", _votes()).join(F.broadcast(table), "votes", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= threshold)))
