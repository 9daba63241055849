"""Reports that compare posts with other posts: rising terms, standout posts, copied texts and asked prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.functions.rounding import percent_half_up, ratio_half_up, ratio_half_up_decimal
from chanalytics.functions.text import STOP_WORDS, TERM_PATTERN

# A number, single commas between its digits allowed, then the currency; not part of a longer number or word.
PRICE_PATTERN = (r"(?<![A-Za-z0-9,.])([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)[ \t\n\x0B\f\r]*"
                 r"(?:[Bb][Ii][Rr][Rr]|[Ee][Tt][Bb])(?![A-Za-z0-9])")


def distinct_terms(text: str) -> Column:
    """The different terms of a text, lower-case and without stop words."""
    terms = F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower)
    return F.array_distinct(F.filter(terms, lambda term: ~term.isin(STOP_WORDS)))


def medians(counts: DataFrame, by: list[str], value: str, n: str) -> DataFrame:
    """Per group the least, middle and greatest ``value``, each of which occurs ``n`` times.

    For an even number of occurrences the two middle values are ``low`` and ``high``. A group's
    values are sorted, not gathered, so that it may hold any number of them.
    """
    group = Window.partitionBy(*by)
    counts = counts.withColumn("_upto", F.sum(n).over(group.orderBy(value))).withColumn("_all", F.sum(n).over(group))
    return counts.groupBy(*by).agg(
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col(value))).alias("low"),
        F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col(value))).alias("high"),
        F.min(value).alias("least"), F.max(value).alias("greatest"), F.max("_all").alias("n"))


def rising_terms(staged: DataFrame, k: int = 10) -> DataFrame:
    """Per week the ``k`` terms whose share of posts rose most against the week before.

    Only weeks that follow a week with posts count. Shares are compared as exact fractions.
    """
    week = F.trunc("message_date_day", "week").alias("week_start_date")
    posts = staged.filter("has_text").select(week, "message_text")
    by_week = Window.orderBy("week_start_date")
    # One row per calendar week, so these windows stay small whatever the number of posts.
    totals = (posts.groupBy("week_start_date").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("rows_before", F.lag("rows").over(by_week))
              .withColumn("week_before", F.lag("week_start_date").over(by_week))
              .filter(F.date_add("week_before", 7) == F.col("week_start_date")).drop("week_before"))
    by_term = Window.partitionBy("term").orderBy("week_start_date")
    terms = (posts.select("week_start_date", F.explode(distinct_terms("message_text")).alias("term"))
             .groupBy("week_start_date", "term").agg(F.count(F.lit(1)).alias("posts"))
             .withColumn("posts_before", F.when(
                 F.lag("week_start_date").over(by_term) == F.date_sub("week_start_date", 7),
                 F.lag("posts").over(by_term)).otherwise(F.lit(0))))
    wide = "decimal(19,0)"
    rise = (F.col("posts").cast(wide) * F.col("rows_before").cast(wide)
            - F.col("posts_before").cast(wide) * F.col("rows").cast(wide))
    # Within a week all rises have the same denominator.
    best = Window.partitionBy("week_start_date").orderBy(F.desc("rise"), "term")
    return (terms.join(totals, "week_start_date").withColumn("rise", rise).filter("rise > 0")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("week_start_date", F.col("rank").cast("int").alias("rank"), "term", "posts", "posts_before",
                    ratio_half_up_decimal(F.col("rise") * 100, F.col("rows").cast(wide) * F.col("rows_before").cast(wide),
                                          2, 5).alias("rise_points")))


def standout_posts(staged: DataFrame, factor: float = 5, days: int = 30) -> DataFrame:
    """Posts with at least ``factor`` times the median views of their channel's ``days`` dates before.

    View counts are summed up per channel and day before each day's counts are handed to the
    days after it that have posts, so the work grows with different counts, not with posts.
    """
    key = ["channel_name", "message_date_day"]
    counts = staged.groupBy(*key, "view_count").agg(F.count(F.lit(1)).alias("n"))
    later = counts.select(
        "channel_name", F.explode(F.sequence(F.date_add("message_date_day", 1), F.date_add("message_date_day", days)))
        .alias("message_date_day"), "view_count", "n")
    earlier = (later.join(staged.select(*key).distinct(), key, "left_semi")
               .groupBy(*key, "view_count").agg(F.sum("n").alias("n")))
    usual = medians(earlier, key, "view_count", "n").select(
        *key, (F.col("low").cast("bigint") + F.col("high")).alias("twice_usual")).filter("twice_usual > 0")
    views = 2 * F.col("view_count").cast("bigint")
    return (staged.select("message_id", *key, "message_date", "view_count").join(usual, key)
            .filter(views >= F.lit(factor) * F.col("twice_usual"))
            .select("message_id", "channel_name", "message_date", "view_count",
                    (F.col("twice_usual") / 2).alias("usual_views"),
                    ratio_half_up(views, "twice_usual", 1).alias("ratio")))


def copied_posts(staged: DataFrame) -> DataFrame:
    """Per pair of channels the texts that one repeats after the other posted them first.

    Case, spaces, tabs and line breaks don't tell texts apart. Only digests of texts are shuffled.
    """
    text = F.translate(F.lower("message_text"), " \t\r\n", "")
    first = (staged.filter(F.col("has_text") & (text != "")).select(
        F.unhex(F.md5(text)).alias("text"), "channel_name", "message_date")
        .groupBy("text", "channel_name").agg(F.min("message_date").alias("first_at")))
    # A text has at most one row per channel here.
    source = F.min(F.struct("first_at", "channel_name")).over(Window.partitionBy("text"))
    first = first.withColumn("source", source)
    texts = first.groupBy("channel_name").agg(F.count(F.lit(1)).alias("texts"))
    delay = F.unix_micros("first_at") - F.unix_micros("source.first_at")
    copies = first.filter("channel_name <> source.channel_name").groupBy(
        F.col("source.channel_name").alias("source_channel"), "channel_name").agg(
        F.count(F.lit(1)).alias("copied_texts"), F.avg(delay / F.lit(3.6e9)).alias("mean_delay_hours"))
    return copies.join(texts, "channel_name").select(
        "source_channel", F.col("channel_name").alias("copying_channel"), "copied_texts",
        percent_half_up("copied_texts", "texts").alias("copied_pct"), "mean_delay_hours")


def product_prices(staged: DataFrame) -> DataFrame:
    """Per term and channel the least, median and greatest price of posts that name exactly one."""
    prices = F.array_distinct(F.transform(
        F.regexp_extract_all("message_text", F.lit(PRICE_PATTERN), 1),
        lambda number: F.regexp_replace(number, ",", "").cast("double")))
    terms = F.filter(distinct_terms("message_text"), lambda term: (term != "birr") & ~term.rlike("[0-9]"))
    offers = (staged.filter("has_text").select("channel_name", "message_text", prices.alias("prices"))
              .filter(F.size("prices") == 1)
              .select("channel_name", F.col("prices")[0].alias("price"), F.explode(terms).alias("term"))
              .groupBy("term", "channel_name", "price").agg(F.count(F.lit(1)).alias("n")))
    return medians(offers, ["term", "channel_name"], "price", "n").select(
        "term", "channel_name", F.col("n").alias("posts"), F.col("least").alias("min_price"),
        ((F.col("low") + F.col("high")) / 2).alias("median_price"), F.col("greatest").alias("max_price"))
