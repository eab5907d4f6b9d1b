"""URL filters: listed rules first, then a character language-model ratio.

URLs that a rule accepts or rejects train two character models, one for each
side.  The models have a variable order: the probability of a character after a
context is smoothed with that after the next shorter context (Witten-Bell), so
long contexts count where they were seen.  A URL's score is the mean difference
of the two log-likelihoods per character.  The limit between accepted and
rejected scores is set on URLs that were held back from training.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.blocks import stored

ORDER = 5  # characters of a gram: a context of up to four and the character after it
SIDES = ("allow", "block")


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without `://`."""
    value = F.coalesce(F.col(url), F.lit(""))
    at = F.locate("://", value)
    rest = F.when(at > 0, F.substring(value, at + 3, F.length(value))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict, or null.

    `rules` holds (verdict, host/path) pairs.  A rule fits its host and all
    subdomains if the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_grams(urls: DataFrame) -> DataFrame:
    """One row per character of host and path: the character and the four before it; digits count as one character."""
    text = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(F.concat("host", "path"), "[0-9]", "0"), F.lit("$"))
    marked = urls.withColumn("__text", text)
    at = F.sequence(F.lit(1), F.length("__text") - ORDER + 1)
    return marked.withColumn("gram", F.explode(F.transform(at, lambda i: F.substring("__text", i, F.lit(ORDER))))).drop("__text")


def gram_scores(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Log-likelihood difference (accepted minus rejected) for each distinct `gram` of `wanted`.

    `training` has `gram` and `verdict` for every character of the labelled URLs.
    """
    counts = {s: F.count_if(F.col("verdict") == s).alias(s) for s in SIDES}
    suffixes = F.explode(F.sequence(F.lit(1), F.lit(ORDER)))
    seen = (
        training.groupBy("gram").agg(*counts.values())
        .withColumn("k", suffixes).groupBy(F.expr("right(gram, k)").alias("suffix")).agg(*[F.sum(s).alias(s) for s in SIDES])
    )
    seen = stored(seen, "url-grams")
    contexts = seen.groupBy(F.expr("left(suffix, length(suffix) - 1)").alias("context")).agg(
        *[F.sum(s).alias(f"{s}_total") for s in SIDES], *[F.count_if(F.col(s) > 0).alias(f"{s}_kinds") for s in SIDES]
    )
    parts = (
        wanted.select("gram").distinct()
        .withColumn("k", suffixes)
        .withColumn("suffix", F.expr("right(gram, k)"))
        .withColumn("context", F.expr("left(suffix, k - 1)"))
        .join(seen, "suffix", "left").join(contexts, "context", "left")
    )
    fields = [*SIDES, *[f"{s}_{x}" for s in SIDES for x in ("total", "kinds")]]
    steps = F.sort_array(F.collect_list(F.struct("k", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in fields])))  # five rows a gram

    def likelihood(side: str) -> Column:
        def longer(p: Column, x: Column) -> Column:
            mass = x[f"{side}_total"] + x[f"{side}_kinds"]
            return F.when(mass > 0, (x[side] + x[f"{side}_kinds"] * p) / mass).otherwise(p)

        return F.log(F.aggregate("steps", F.lit(1 / 256), longer))

    return parts.groupBy("gram").agg(steps.alias("steps")).select("gram", (likelihood("allow") - likelihood("block")).alias("gain"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Add `score` to the distinct URLs (host, path) without a rule: above 0 looks accepted.

    `urls` has host, path and verdict (null without a rule) and should be
    stored.  A fifth of the ruled URLs sets the limit and trains nothing.  With
    examples of one side only, that side's verdict stands for all.
    """
    held = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    grams = url_grams(urls.withColumn("held", held))
    tested = F.col("verdict").isNull() | F.col("held")
    gains = gram_scores(grams.filter(F.col("verdict").isNotNull() & ~F.col("held")), grams.filter(tested))
    scored = stored(grams.filter(tested).join(gains, "gram").groupBy("host", "path", "verdict").agg(F.avg("gain").alias("raw")), "url-scores")
    stats = {r["verdict"]: r for r in scored.filter("verdict is not null").groupBy("verdict").agg(F.avg("raw").alias("mean"), F.coalesce(F.stddev("raw"), F.lit(0.0)).alias("spread")).collect()}
    if len(stats) == 2:
        allow, block = stats["allow"], stats["block"]
        widths = allow["spread"] + 1e-6, block["spread"] + 1e-6
        limit = (allow["mean"] * widths[1] + block["mean"] * widths[0]) / sum(widths)
        score = F.col("raw") - limit
    else:
        score = F.lit(-1.0 if "block" in stats else 1.0)
    return scored.filter("verdict is null").select("host", "path", score.alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (`allow` or `block`) and score to every row.

    The score is null where a rule decides.  Repeated URLs are scored once.
    Existing columns of these names are replaced.
    """
    host, path = split_url(url)
    parsed = pages.withColumns({"host": host, "path": path}).withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    distinct = stored(parsed.select("host", "path", F.col("__rule.verdict").alias("verdict")).distinct(), "urls")
    scores = score_urls(distinct).select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.col("score").alias("__score"))
    same = F.col("__rule").isNull() & (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path"))
    learned = F.when(F.col("__score") < 0, "block").otherwise("allow")
    return (
        parsed.join(scores, same, "left")
        .withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce(F.col("__rule.verdict"), learned), "score": F.col("__score")})
        .drop("__rule", "__host", "__path", "__score")
    )
