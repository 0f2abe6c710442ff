"""Accept or reject URLs by rules, and by two character models where no rule fits.

URLs that a rule decides teach two variable-order Markov models, one of accepted and one
of rejected URLs. Each predicts a character from up to ``ORDER`` characters before it and
backs off to shorter contexts by Witten-Bell smoothing: the fewer different characters
followed a context, the more that context is trusted. A URL's score is the difference of
its log-likelihoods by character. The threshold is the score that separates held-out
rule-decided URLs best.

Counts, models and scores are joins and sums over distinct character windows, so long
URLs, frequent hosts and repeated URLs cost nothing extra in any single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista.llm.storage import staged

ORDER = 4
ALPHABET = 256  # possible characters of the uniform model below order zero
START = "\u0002"


@dataclass(frozen=True)
class Rule:
    """Fits a host with its subdomains if the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: between the first ``://`` and ``/``, ``?``, ``#`` or the end, A to Z lower-cased; then up to ``?`` or ``#``.

    Both are empty for a null URL and for one without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``struct(rule, verdict)`` of the longest fitting rule, or null."""
    chosen = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found) if chosen is None else chosen.when(fits, found)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _windows(urls: DataFrame, order: int) -> DataFrame:
    """One row per character of each URL: the character after up to ``order`` others. The end counts as a character."""
    text = F.concat(F.lit(START * order), "text", F.lit("\u0003"))
    return urls.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") + 1),
                                                  lambda i: F.substring(text, i, F.lit(order + 1)))).alias("window"))


def _model(windows: DataFrame, order: int) -> DataFrame:
    """Smoothed log-ratio of the accepting to the rejecting model for each distinct window.

    ``windows`` has ``window``, and ``accepted`` and ``rejected`` occurrences (zero for windows
    that only occur in URLs to be judged).
    """
    current = windows.select("window", F.lit(1 / ALPHABET).alias("p_accepted"), F.lit(1 / ALPHABET).alias("p_rejected"))
    for length in range(order + 1):  # characters of context
        key = F.substring("window", order + 1 - length, length + 1)
        grams = (windows.groupBy(key.alias("gram")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
        context = F.substring("gram", 1, length)
        followers = grams.groupBy(context.alias("context")).agg(
            *(f(c).alias(f"{n}_{c}") for c in ("accepted", "rejected")
              for n, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
        grams = grams.withColumn("context", context).join(followers, "context")
        current = current.withColumn("gram", key).join(grams, "gram")
        mixed = {f"p_{c}": F.when(F.col(f"all_{c}") == 0, F.col(f"p_{c}")).otherwise(
            (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}")))
            for c in ("accepted", "rejected")}
        current = current.select("window", *(v.alias(k) for k, v in mixed.items()))
    return current.select("window", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score above which held-out URLs are accepted with the least balanced error.

    Scores are counted in steps of 0.01 between -10 and 10, so a bounded table is compared.
    """
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100)))
    rows = (scored.where("held_out and verdict is not null").groupBy(step.alias("at"))
            .agg(F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")).orderBy("at").collect())
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return 0.0
    best, cut, lost, caught = 1.0, 0.0, 0, 0
    for row in rows:
        lost, caught = lost + row["good"], caught + row["bad"]
        error = lost / good + 1 - caught / bad
        if error < best:
            best, cut = error, (row["at"] + 1) / 100
    return cut


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], order: int = ORDER) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict, score)``, one row per input row.

    Input: ``page_id`` and ``url``; other columns are ignored whatever their names.
    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the models'.
    ``score`` is the log-likelihood difference per character, accepted less rejected.

    Null URLs and URLs without ``://`` have an empty host and path and are judged by the
    models as an empty text; so is every URL if no rule decides any. Ties are accepted.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"))
    urls = (rows.select("host", "path").distinct()
            .select("host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
            .select("host", "path", "found.rule", "found.verdict", F.concat("host", "path").alias("text"),
                    (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_out")))
    urls = staged(urls, "urls")
    taught = lambda verdict: F.count_if((F.col("verdict") == verdict) & ~F.col("held_out"))
    chars = _windows(urls.select("text", "verdict", "held_out", "host", "path"), order)
    counts = staged(chars.groupBy("window").agg(taught("allow").alias("accepted"), taught("block").alias("rejected")), "url-windows")
    model = staged(_model(counts, order), "url-model")
    scores = (chars.select("host", "path", "window").join(model, "window").groupBy("host", "path").agg(F.avg("ratio").alias("score")))
    scored = staged(urls.drop("text").join(scores, ["host", "path"]), "url-scores")
    cut = _threshold(scored)
    judged = scored.select("host", "path", "rule", "score", F.coalesce(
        "verdict", F.when(F.col("score") >= cut, "allow").otherwise("block")).alias("verdict"))
    return rows.join(judged, ["host", "path"]).select("page_id", "url", "host", "path", "rule", "verdict", "score")
