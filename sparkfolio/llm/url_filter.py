"""URL filtering: explicit host rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models of URL characters are trained, one on
the URLs that the rules accept and one on those that they reject.  A URL without
a rule is judged by the difference of its log-likelihoods under the two models
per character, against a threshold calibrated on the URLs with a rule.

Every character counts as itself, digits and other scripts included, so the number
of grams has no small bound.  At most ``BROADCAST_ROWS`` grams can each make up more
than one in ``BROADCAST_ROWS`` of all: those are broadcast, and the others joined by a
shuffle, in which none of them is frequent enough to burden one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

#: (verdict, host, path prefix), as written in block and allow lists.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Longest gram: a character and up to three before it.
ORDER = 4
#: Weight of the next shorter context's estimate, in characters seen.
PRIOR = 4.0
#: Grams that are broadcast, at most (about 50 bytes each).
BROADCAST_ROWS = 200_000
#: Stands before the text; no URL holds it.
START = "\0"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the URL, or NULL."""
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, prefix in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def grams(host: Column, path: Column) -> Column:
    """One gram of ``ORDER`` characters per character, in lower case, the text padded in front."""
    text = F.lower(F.concat(host, path))
    chars = F.split(F.concat(F.lit(START * (ORDER - 1)), text), "")
    ends = F.when(F.length(text) > 0, F.sequence(F.lit(ORDER), F.length(text) + F.lit(ORDER - 1)))
    return F.transform(ends, lambda i: F.concat(*[F.get(chars, i - F.lit(ORDER - k)) for k in range(ORDER)]))


def gram_ratios(counts: DataFrame) -> DataFrame:
    """(gram, n, ratio): log probability of its last character if accepted, less that if rejected.

    ``counts`` has gram, n, accepted and rejected.  Each order's estimate is mixed
    with the next shorter one's, down to equal chances for all characters there are.
    """
    ratio = counts.select("gram", "n")
    equal = 1.0 / max(1, counts.select(F.expr("right(gram, 1)")).distinct().count())
    estimates = {"accepted": F.lit(equal), "rejected": F.lit(equal)}
    for order in range(1, ORDER + 1):
        tail, context = F.expr(f"right(gram, {order})"), F.expr(f"left(right(gram, {order}), {order - 1})")
        seen = counts.groupBy(tail.alias(f"tail{order}")).agg(
            F.sum("accepted").alias(f"a{order}"), F.sum("rejected").alias(f"r{order}"))
        before = counts.groupBy(context.alias(f"context{order}")).agg(
            F.sum("accepted").alias(f"ca{order}"), F.sum("rejected").alias(f"cr{order}"))
        # Tables of single characters are small, and their keys frequent.
        ratio = (ratio.join(F.broadcast(seen) if order == 1 else seen, tail == F.col(f"tail{order}"))
                 .join(F.broadcast(before) if order <= 2 else before, context == F.col(f"context{order}")))
        estimates = {
            "accepted": (F.col(f"a{order}") + PRIOR * estimates["accepted"]) / (F.col(f"ca{order}") + PRIOR),
            "rejected": (F.col(f"r{order}") + PRIOR * estimates["rejected"]) / (F.col(f"cr{order}") + PRIOR),
        }
    return ratio.select("gram", "n", (F.log(estimates["accepted"]) - F.log(estimates["rejected"])).alias("ratio"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` (row, host, path and others) with score, the mean ratio of their grams in ``model``."""
    found = urls.select("row", F.explode(grams(F.col("host"), F.col("path"))).alias("gram"))
    size, total = model.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if size <= BROADCAST_ROWS:
        ratios = found.join(F.broadcast(model), "gram").select("row", "ratio")
    else:
        often = F.col("n") * BROADCAST_ROWS > total
        frequent, rare = F.broadcast(model.where(often)), model.where(~often)
        ratios = (found.join(frequent, "gram").select("row", "ratio")
                  .union(found.join(frequent, "gram", "left_anti").join(rare, "gram").select("row", "ratio")))
    scores = ratios.groupBy("row").agg(F.avg("ratio").alias("score"))
    return urls.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score for every row of ``pages``.

    A NULL URL, or one without ``://``, has an empty host and path; it scores 0
    and is allowed, as is every URL without a rule if the rules accept none or
    reject none, since there is then nothing to compare.  Repeated rows are
    judged alike, and a score on the threshold is allowed.
    """
    urls = pages.select(pages["page_id"], host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    urls = checkpointed(urls.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
                        .withColumn("row", F.monotonically_increasing_id()))
    verdict = F.col("fit.verdict")

    counts = (urls.select(verdict.alias("verdict"), F.explode(grams(F.col("host"), F.col("path"))).alias("gram"))
              .groupBy("gram").agg(F.count("*").alias("n"),
                                   F.count_if(F.col("verdict") == "allow").alias("accepted"),
                                   F.count_if(F.col("verdict") == "block").alias("rejected")))
    scores = checkpointed(score_urls(urls, checkpointed(gram_ratios(checkpointed(counts)))))
    means = scores.agg(F.avg(F.when(verdict == "allow", F.col("score"))).alias("accepted"),
                       F.avg(F.when(verdict == "block", F.col("score"))).alias("rejected"))
    threshold = means.select(F.coalesce((F.col("accepted") + F.col("rejected")) / 2, F.lit(float("-inf")))
                             .alias("threshold"))
    by_score = F.when((F.col("host") == "") | (F.col("score") >= F.col("threshold")), "allow").otherwise("block")
    return scores.crossJoin(F.broadcast(threshold)).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(verdict, by_score).alias("verdict"), "score")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every URL of the pages table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
