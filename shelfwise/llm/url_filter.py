"""Allow or block URLs by host and path rules and, where none fits, by
gradient-boosted trees over lexical features of the URL.

The trees learn from labelled URLs, which have nothing to do with the rules.  By
default the labels come from the words in host names: a host that names an unwanted
subject is blocked, every other one allowed.  The features do not know these words, so
the trees also recognise hosts of the same make whose words are on no list.  They are
length, path depth, digit share, character entropy, numbers of parameters, host labels
and hyphens, and how often URLs with the same host suffix were blocked.  Everything runs
as built-in expressions and Spark ML.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import stored

# (verdict, host and path).  A rule fits its host and all subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/"))
# Words of host names that tell unwanted subjects: gambling, drugs, adult content,
# loans, counterfeits, junk mail and tracking.
UNWANTED = ["ads", "adult", "bet", "bets", "betting", "casino", "escort", "loan", "loans", "lottery",
            "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "track", "tracker",
            "viagra", "xxx"]
# Labelled URLs used for training at most.
TRAINING_ROWS = 50_000
FEATURES = ["url_chars", "depth", "digit_share", "entropy", "n_params", "host_labels", "host_hyphens",
            "suffix_blocked", "domain_blocked"]


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of column ``url``; both
    are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host,
                              "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules=RULES) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, else null."""
    cases = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith(
            "path", F.lit("/" + path))
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _lexical(pages: DataFrame) -> DataFrame:
    """Add the features that need the URL alone."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    labels = F.split("host", r"\.")
    return pages.withColumns({
        "url_chars": F.length(url).cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0),
                               lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "n_params": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
        "host_labels": F.size(labels).cast("double"),
        "host_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "suffix": F.element_at(labels, -1),
        "domain": F.array_join(F.slice(F.reverse(labels), 1, 2), ".")})


def _blocked_share(known: DataFrame, key: str) -> DataFrame:
    """Share of blocked URLs per host suffix, drawn towards one half."""
    return known.groupBy(key).agg(((F.sum("label") + 5) / (F.count("label") + 10)).alias(f"{key}_blocked"))


def host_labels(pages: DataFrame, words: list[str] = UNWANTED) -> DataFrame:
    """``url, verdict`` of all pages with a host, by the words of the host."""
    found = F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*[F.lit(w) for w in words]))
    return split_url(pages.select("url")).where("host <> ''").select(
        "url", F.when(found, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, *, rules=RULES, labelled: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``verdict`` is the rule's where one fits, else that of the trees.
    ``labelled`` holds the training data as ``url, verdict`` (default:
    ``host_labels`` of the pages); about ``TRAINING_ROWS`` of them are used, chosen by
    a hash of the URL.  A null URL has an empty host and path.  With one kind of
    verdict only, or none, to learn from, every other URL gets that one, or ``allow``.
    """
    verdict_of = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)])

    slim = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    read = stored(_lexical(split_url(slim)).withColumn("rule", matching_rule(rules))
                  .withColumn("known", verdict_of[F.col("rule")]).drop("url"), "urls")
    taught = (host_labels(slim) if labelled is None else labelled).where("verdict in ('allow', 'block')")
    known = stored(_lexical(split_url(taught.select("url", (F.col("verdict") == "block").cast("double").alias("label"))))
                   .withColumn("draw", F.pmod(F.xxhash64("url"), F.lit(2**32))).drop("url"), "labelled")

    suffix, domain = (stored(_blocked_share(known, key), key) for key in ("suffix", "domain"))
    n, blocked = known.agg(F.count("label"), F.sum("label")).first()
    out = ["id", "host", "path", "rule"]
    if not blocked or blocked == n:
        usual = "block" if blocked else "allow"
        judged = read.select(*out, F.coalesce("known", F.lit(usual)).alias("verdict"))
        return judged.withColumnRenamed("id", id_col)

    def features(df: DataFrame) -> DataFrame:
        full = df.join(suffix, "suffix", "left").join(domain, "domain", "left").fillna(
            0.5, ["suffix_blocked", "domain_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(full)

    sample = known.where(F.col("draw") < int(min(1, TRAINING_ROWS / n) * 2**32))
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=7).fit(
        stored(features(sample).select("features", "label"), "training"))
    judged = trees.transform(features(read))
    own = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), *out[1:], F.coalesce("known", own).alias("verdict"))
