"""Mix documents so that each domain supplies a target share of the words.

A naive Bayes classifier, trained on labelled documents, gives every document a
probability for each domain; mixed texts thus count towards several. Projected
gradient descent on the squared misses then finds a non-negative rate per document
such that the expected words of each domain meet their targets. Everything runs as
DataFrame expressions; only one number per domain reaches the driver in each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.storage import stored

# Labelled documents the classifier is trained on, and words it knows.
TRAINING_DOCUMENTS = 5_000
VOCABULARY = 1_000


def _words(text: str) -> Column:
    return F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def train(labelled: DataFrame, domains: list[str], training_documents: int = TRAINING_DOCUMENTS,
          vocabulary: int = VOCABULARY) -> DataFrame:
    """Word weights of the classifier: ``word`` and ``weight`` (log-probability per domain).

    ``labelled`` has doc_id, text and domain; rows of other or null domains are ignored.
    At most ``training_documents`` rows are used, drawn by a hash of their id, and the
    ``vocabulary`` words that fill the largest share of any domain are kept.
    """
    labelled = labelled.where(F.col("domain").isin(domains))
    # The hash first thins the rows out to about twice the number wanted, so that few meet in one task.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    share = min(1.0, 2 * training_documents / max(1, labelled.count()))
    sample = labelled.where(draw <= int(share * (1 << 40))).orderBy(draw, "doc_id").limit(training_documents)
    counts = stored(
        sample.select("domain", _words("text").alias("word")).where("word <> ''").groupBy("word").agg(
            *(F.sum((F.col("domain") == name).cast("double")).alias(f"n{k}") for k, name in enumerate(domains))),
        "domain-words")
    totals = counts.agg(*(F.coalesce(F.sum(f"n{k}"), F.lit(0.0)) for k in range(len(domains)))).first()
    shares = [(F.col(f"n{k}") + 0.5) / (totals[k] + 0.5 * vocabulary) for k in range(len(domains))]
    largest = F.greatest(*shares) if len(shares) > 1 else shares[0]
    return stored(counts.orderBy(largest.desc(), "word").limit(vocabulary)
                  .select("word", F.array(*(F.log(share) for share in shares)).alias("weight")), "domain-weights")


def memberships(docs: DataFrame, weights: DataFrame, n_domains: int) -> DataFrame:
    """``(doc_id, n_words, membership)``: each document's words and its probability per domain.

    The evidence of a text's words is divided by the root of their number, since words
    of one text are not independent. Texts without known words belong to all domains
    alike. Rows that share an id count as one document.
    """
    known = (docs.select("doc_id", _words("text").alias("word"))
             .join(F.broadcast(weights), "word", "left").groupBy("doc_id").agg(
                 F.sum((F.col("word") != "").cast("bigint")).alias("n_words"), F.count("weight").alias("n_known"),
                 *(F.coalesce(F.sum(F.col("weight")[k]), F.lit(0.0)).alias(f"e{k}") for k in range(n_domains))))
    evidence = F.array(*(F.col(f"e{k}") / F.sqrt(F.greatest("n_known", F.lit(1))) for k in range(n_domains)))
    odds = known.select("doc_id", "n_words", evidence.alias("evidence")).select(
        "doc_id", "n_words", F.transform("evidence", lambda e: F.exp(e - F.array_max("evidence"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda s, x: s + x)
    return odds.select("doc_id", "n_words", F.transform("odds", lambda x: x / total).alias("membership"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps, from 1 and never below 0."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def descend(rate, step):
        slope = F.aggregate(F.zip_with("membership", step, lambda m, g: m * g), F.lit(0.0), lambda s, x: s + x)
        return F.greatest(F.lit(0.0), rate - slope)

    return F.aggregate(history, F.lit(1.0), descend)


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 0.001, rounds: int = 60) -> DataFrame:
    """Add ``rate``: how often to take each document to reach the targets.

    ``targets`` are shares of the present number of words. Each domain's miss is
    measured against its present words, which makes a step of length 1 converge. A
    domain without any words cannot be served; the other domains still meet theirs.
    ``members`` is read once per round, so pass a stored table.
    """
    steps: list[list[float]] = []
    present = goal = None
    for _ in range(rounds):
        words = members.select("n_words", "membership", _rate(steps).alias("rate"))
        row = words.agg(*(F.coalesce(F.sum(F.col("n_words") * F.col("rate") * F.col("membership")[k]), F.lit(0.0))
                          for k in range(len(targets)))).first()
        if present is None:
            present = list(row)
            goal = [share / sum(targets) * sum(present) for share in targets]
        misses = [(now - want) / had if had > 0 else 0.0 for now, want, had in zip(row, goal, present)]
        if max(map(abs, misses)) <= tolerance:
            break
        steps.append(misses)
    return members.withColumn("rate", _rate(steps))


def copies(rate: str = "rate", key: str = "doc_id") -> Column:
    """Whole copies to take: the rate rounded up or down by a hash of the id, right on average."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(F.col(rate) + draw).cast("bigint")


def mix(docs: DataFrame, targets: dict[str, float], domain: str = "lang") -> DataFrame:
    """Per document its words, domain probabilities (in the order of ``targets``), rate and copies.

    The documents whose ``domain`` column names a target domain train the classifier.
    """
    labelled = docs.select("doc_id", "text", F.col(domain).alias("domain"))
    weights = train(labelled, list(targets))
    members = stored(memberships(docs, weights, len(targets)), "domain-membership")
    return fit_rates(members, list(targets.values())).withColumn("copies", copies())
