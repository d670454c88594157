"""Verdicts on page addresses: given rules first, then mined ones.

A given rule names a host and the start of a path; it fits the host and all its
subdomains. Addresses that no rule fits are judged by association rules:
frequent combinations of address tokens that mostly lead to rejected documents,
mined by FP-growth from labelled addresses. Mined rules are looked up by their
rarest token, so an address is compared only with rules that share one with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
ALLOW, BLOCK = "allow", "block"
#: Mined rules hold for at least this share of labelled addresses ...
SUPPORT = 0.01
#: ... and at least this share of those is rejected.
CONFIDENCE = 0.6
_REJECTED = "label=rejected"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both are empty
    without ``://`` or an address."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule_host, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """What an address is made of: its host and every domain above it, and the
    parts of its path, without numbers."""
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    parts = F.filter(F.split(path, "/"), lambda part: (part != "") & ~part.rlike(r"^\d"))
    return F.array_distinct(F.concat(above, F.transform(parts, lambda part: F.concat(F.lit("path="), part))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(needs, confidence) of token combinations that lead to rejection, from
    rows of ``tokens`` and ``rejected``. Rules that need more tokens than
    another without being surer are left out."""
    items = labelled.select(F.when(F.col("rejected"), F.concat("tokens", F.array(F.lit(_REJECTED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == _REJECTED).select(F.array_sort("antecedent").alias("needs"), "confidence")
    simpler = rules.select(F.col("needs").alias("fewer"), F.col("confidence").alias("surer"))
    beaten = (F.size("fewer") < F.size("needs")) & (F.size(F.array_except("fewer", "needs")) == 0) & (F.col("surer") >= F.col("confidence"))
    keyed = rules.withColumn("key", F.explode("needs"))
    by_key = simpler.withColumn("key", F.col("fewer")[0])
    return keyed.join(by_key, (keyed.key == by_key.key) & beaten, "left_anti").groupBy("needs").agg(
        F.max("confidence").alias("confidence"), F.count("*").alias("unbeaten")
    ).where("unbeaten = size(needs)").drop("unbeaten")


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, confidence): the surest rule for each distinct ``tokens`` of
    ``addresses`` that fits one."""
    kinds = addresses.select("tokens").distinct()
    spread = kinds.select("tokens", F.explode("tokens").alias("token"))
    often = spread.groupBy("token").agg(F.count("*").alias("often"))
    keys = rules.select("needs", "confidence", F.explode("needs").alias("token")).join(often, "token")
    index = keys.groupBy("needs", "confidence").agg(F.min_by("token", F.struct("often", "token")).alias("token"))
    fits = spread.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    return fits.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_addresses(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) of every page.

    ``pages`` needs page_id and url, ``labels`` url and rejected (boolean).
    The verdict is that of the longest given rule; without one (rule null) it
    is ``block`` if a mined rule fits, with its confidence, and else ``allow``.
    Null addresses have an empty host and path and are allowed. Every row
    gives a row; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = [host.alias("host"), path.alias("path")]
    with Scratch(pages.sparkSession, "url_rules") as scratch:
        labelled = labels.where("rejected IS NOT NULL").select(*split, "rejected").select(tokens(F.col("host"), F.col("path")).alias("tokens"), "rejected")
        mined = scratch.store(mine_rules(labelled), "mined", keep=True)
    judged = pages.select("page_id", *split).withColumn("given", given_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", F.when(F.col("given").isNull(), tokens(F.col("host"), F.col("path")))
    )
    fitting = matching_rules(judged.where("given IS NULL"), mined)
    return judged.join(fitting, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("confidence").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
        "confidence",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's address. Labels come from the document that an
    address names by the number in its path: poor or toxic ones are rejected."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("rejected")
    )
    _, path = host_and_path(F.col("url"))
    named = pages.withColumn("doc_id", F.regexp_extract(path, r"/(\d{1,18})(?:[/.]|$)", 1).try_cast("long"))
    return judge_addresses(pages, named.join(labels, "doc_id").select("url", "rejected"))
