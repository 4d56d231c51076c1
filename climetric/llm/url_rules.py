"""Allowing and blocking URLs by kept rules, and by rules mined from labelled pages.

A kept rule names a host and the beginning of a path; it fits the host and its
subdomains, and the longest fitting rule decides. For other URLs, FP-growth finds the
combinations of URL tokens that go along with a label; of those, the ones with enough
support, whose pages are bad more often than chance explains, become rules. Each is filed under its rarest token, so a URL is
held only against rules that share one with it, and the surest rule that it holds in
full decides. A URL that no rule fits is allowed.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no
kept rule and has no tokens; labels that are null do not count as bad; without labelled
pages nothing is mined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.session import materialize, materialize_counted

#: Least share of the labelled pages that are bad and hold a combination, and the share of a
#: combination's pages that bad ones must exceed.
SUPPORT, CONFIDENCE = 0.001, 0.5
#: Standard errors by which that share must exceed the share of bad pages overall. Thousands
#: of combinations are tried, so it takes more than the usual two.
SURPRISE = 4.0
#: A combination also needs this many labelled pages, however few there are in all.
LEAST_PAGES = 10
_BAD, _GOOD = "label bad", "label good"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct words of a URL; all numbers are one token."""
    address = F.translate(F.regexp_extract(url, r"://([^#]*)", 1), _CAPITALS, _CAPITALS.lower())
    words = F.filter(F.split(F.regexp_replace(address, r"\d+", "0"), r"[^\p{L}0]+"), lambda x: x != "")
    return F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))


def kept_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest of a few hand-kept rules that fits: a struct of length, rule and verdict."""
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + x.host)) & path.startswith(x.path),
                   F.struct(F.lit(len(x.host + x.path)).alias("length"),
                            F.lit(x.host + x.path).alias("rule"), F.lit(x.verdict).alias("verdict")))
            for x in rules]
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.greatest(none, none, *fits)


def _labelled_items(pages: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Labelled URLs as sets of ``items`` for mining, the ``tokens`` behind each item, and the
    numbers of labelled and of bad URLs.

    Tokens that occur in exactly the same URLs are one item, named by the smallest of them:
    they cannot be told apart, and apart they would double the combinations with every token.
    A token of all URLs says nothing and is no item.
    """
    labelled, rows = materialize_counted(
        pages.select("page_id", url_tokens(F.col("url")).alias("tokens"))
        .join(labels.select("page_id", F.coalesce("bad", F.lit(False)).alias("bad")), "page_id")
        .select(F.monotonically_increasing_id().alias("row"), "tokens", "bad"), "labelled-urls")
    mark = F.xxhash64("row")
    tokens = labelled.select("row", "bad", F.explode("tokens").alias("token"))
    where = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(mark, 24)).alias("high"),
        F.sum(mark.bitwiseAND(0xFFFFFF)).alias("low"))
    # Tokens of one item stand in one URL, so these lists are never longer than a URL.
    items = materialize(where.where(F.col("n") < rows).groupBy("n", "high", "low").agg(
        F.min("token").alias("item"), F.array_sort(F.collect_list("token")).alias("members")).drop("high", "low"),
        "url-items")
    baskets = tokens.join(items.select(F.col("item").alias("token")), "token").groupBy("row", "bad").agg(
        F.collect_list("token").alias("items"))
    bad = labelled.agg(F.count_if("bad")).first()[0]
    return baskets, items, rows, bad


def mine_rules(pages: DataFrame, labels: DataFrame, support: float = SUPPORT,
               confidence: float = CONFIDENCE, surprise: float = SURPRISE) -> DataFrame:
    """Rules from labelled pages: tokens, token (the rarest of them), confidence and support.

    ``labels`` has page_id and bad (boolean). A combination of tokens is a rule when most of
    its pages are bad, and by more than chance: their share lies at least ``surprise``
    standard errors above that of all pages. Of a rule and a shorter one within it, the longer
    stays only if it is surer.
    """
    baskets, items, rows, bad = _labelled_items(pages, labels)
    label = F.array(F.when(F.col("bad"), _BAD).otherwise(_GOOD))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, LEAST_PAGES / max(1, rows))),
                     minConfidence=confidence).fit(baskets.select(F.concat("items", label).alias("items")))
    share = bad / max(1, rows)
    # The support of a rule counts the bad pages alone; confidence leads back to all of its pages.
    fitted = baskets.count()
    pages_of = F.col("support") * fitted / F.col("confidence")
    error = F.sqrt(F.lit(share * (1 - share)) / pages_of)
    found = (model.associationRules.where(F.col("consequent")[0] == _BAD)
             .where(~F.exists("antecedent", lambda x: x.startswith("label ")))
             .where((F.col("confidence") > confidence) & (F.col("confidence") - share >= surprise * error))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence",
                     (F.col("support") * fitted / max(1, rows)).alias("support")))
    found = materialize(found, "url-rules")
    placed = found.select("*", F.explode("tokens").alias("item")).join(items, "item")
    filed = placed.groupBy("tokens", "confidence", "support").agg(
        F.min_by("item", F.struct("n", "item")).alias("token"),
        F.array_sort(F.flatten(F.collect_list("members"))).alias("members"))
    shorter = filed.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"),
                           F.col("token").alias("part_token"))
    spread = filed.select("tokens", "confidence", F.explode("tokens").alias("own"))
    surpassed = (spread.join(shorter, F.col("own") == F.col("part_token"))
                 .where((F.size("part") < F.size("tokens")) & (F.col("part_confidence") >= F.col("confidence"))
                        & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens").distinct())
    return materialize(filed.join(surpassed, "tokens", "left_anti").select(
        F.col("members").alias("tokens"), "confidence", "support", "token"), "url-rules")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], mined: DataFrame) -> DataFrame:
    """The pages, with all their columns, and host, path, rule (the kept rule that decides,
    or null), verdict, and mined_tokens (the mined rule that fits best, or null).

    Columns of the pages that are named like a result give way to it.
    """
    held = pages.drop("host", "path", "rule", "verdict", "mined_tokens")
    urls = pages.select("url").where("url is not null").distinct()
    matches = (urls.select("url", url_tokens(F.col("url")).alias("own"))
               .select("*", F.explode("own").alias("token")).join(mined, "token")
               .where(F.size(F.array_except("tokens", "own")) == 0)
               .groupBy(F.col("url").alias("matched"))
               .agg(F.max(F.struct("confidence", "support", "tokens")).alias("best")))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    kept = kept_rule(host, path, rules)
    return (held.join(matches, F.col("url") == F.col("matched"), "left")
            .select(*(F.col(x) for x in held.columns), host.alias("host"), path.alias("path"),
                    kept["rule"].alias("rule"),
                    F.coalesce(kept["verdict"], F.when(F.col("best").isNotNull(), "block")
                               .otherwise("allow")).alias("verdict"),
                    F.col("best.tokens").alias("mined_tokens")))
