"""Allow or block pages by their URL: fixed rules first, then a learned classifier.

The classifier is a logistic regression on hashed character trigrams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 14
MOST_LABELLED = 100_000  # labelled rows to train from; more are sampled by a hash of the URL


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, with A-Z in lower case, and ``path``.

    The host begins after the first ``://`` and ends before ``/``, ``?``, ``#`` or
    the end; the path follows up to ``?``, ``#`` or the end. Both are empty for a
    null URL and one without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower()),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    of_host = (F.col("host") == host) | F.col("host").endswith("." + host)
    return of_host & F.col("path").startswith(slash + path)


def with_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``rule``, the longest rule that fits ``host`` and ``path``, and ``verdict``; null if none does.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and all
    subdomains if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    found = F.coalesce(F.lit(None).cast("string"), *(F.when(_fits(rule), F.lit(rule)) for rule in ordered))
    verdict = reduce(lambda case, rule: case.when(F.col("rule") == rule, rules[rule]), ordered, F.when(F.lit(False), ""))
    return pages.withColumn("rule", found).withColumn("verdict", verdict)


def _with_trigrams(pages: DataFrame) -> DataFrame:
    def trigrams(part: str) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.lit(part + ":"), F.substring(text, at, F.lit(3))))

    return pages.withColumn("trigrams", F.concat(trigrams("host"), trigrams("path")))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the classifier to ``(url, blocked boolean)``; rows with a null are left out. None if no row is left."""
    labelled = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
    count = labelled.count()
    if not count:
        return None
    share = min(1.0, MOST_LABELLED / count)
    sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
    rows = _with_trigrams(with_host_and_path(sample)).select("trigrams", F.col("blocked").cast("double").alias("label"))
    counts = HashingTF(inputCol="trigrams", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[counts, LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows.coalesce(1))


def judge(pages: DataFrame, model: PipelineModel | None, rules: dict[str, str], id_col: str = "page_id") -> DataFrame:
    """``id, host, path, rule, verdict`` of every page: the rule's verdict, else the classifier's.

    Without a classifier, pages that no rule fits are allowed. Pages with a null or
    malformed URL are judged like an empty host and path.
    Repeated rows give repeated results.
    """
    ruled = with_rule(with_host_and_path(pages.select(id_col, "url")), rules)
    scored, learned = ruled, F.lit(ALLOW)
    if model:
        scored = model.transform(_with_trigrams(ruled))
        learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return scored.select(id_col, "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))
