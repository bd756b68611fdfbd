"""URL filter: a list of host and path rules, extended by mined ones.

Frequent combinations of URL tokens are mined from all URLs, labelled by
whether the list blocks them.  Combinations that almost always come with a
block become rules of their own and judge the URLs the list says nothing about.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import stored
from cuvee.operators.common import broadcast_if_small

BLOCKED = "verdict:block"


def host_and_path(url):
    """Host (A-Z lower-cased) and path after the first ``://``; both empty
    for null and for texts without it."""
    def part(group):
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def listed_rule(rules, host, path):
    """The longest fitting rule of a list, or null.  ``a.b/c/`` fits host a.b
    and its subdomains where the path starts with /c/."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host, path):
    """Distinct tokens of a URL: host labels from the top domain down to the
    site, and words of the path; numbers are left out."""
    words = F.split(F.concat(F.translate(host, ".", " "), F.lit(" /"), F.regexp_replace(path, "[/._=-]+", " /")), " ")
    return F.array_distinct(F.filter(words, lambda w: ~w.rlike(r"^/?\d*$")))


def mine_rules(known: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """Rules (``rule_tokens``, ``confidence``, ``support``) that predict a
    block, from ``tokens`` and ``blocked`` of labelled URLs.

    ``min_support`` is the share of those URLs a rule has to apply to and
    block, at least; ``min_confidence`` the share blocked of those with its
    tokens.

    A token that suffices alone is a rule and takes no part in longer ones,
    which could only block the same URLs.  Nor do tokens in too few blocked
    URLs, and tokens that always occur together count as one.  So long URLs
    that recur do not multiply the combinations.
    """
    c = F.col
    known = known.filter(F.size("tokens") > 0)
    total = known.count()
    uses = known.select(F.explode("tokens").alias("token"), "blocked", F.xxhash64("tokens").alias("url")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("hits"), F.sum(c("url").cast("decimal(38,0)")).alias("urls"))
    uses = stored(uses.filter(c("hits") >= min_support * total), "url-tokens")
    enough = c("hits") >= min_confidence * c("n")
    alone = uses.filter(enough).select(F.array("token").alias("rule_tokens"), (c("hits") / c("n")).alias("confidence"),
                                       (c("hits") / F.lit(total)).alias("support"))
    # At most the tokens of an average URL divided by min_support.
    others = uses.filter(~enough).groupBy("n", "hits", "urls").agg(F.min("token").alias("token")).agg(
        F.collect_list("token").alias("others"))
    items = F.array_intersect("tokens", "others")
    baskets = known.crossJoin(F.broadcast(others)).select(
        F.when(c("blocked"), F.array_append(items, F.lit(BLOCKED))).otherwise(items).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return alone.union(model.associationRules.filter(c("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent"), "confidence", "support"))


def url_verdicts(pages: DataFrame, rules: dict[str, str], min_support: float = 0.002,
                 min_confidence: float = 0.9) -> DataFrame:
    """One row per page: page_id, ``host``, ``path``, the listed ``rule``
    that fits or null, ``verdict`` (allow or block) and, where a mined rule
    decided, its ``confidence``.

    ``rules`` maps listed rules to verdicts; the longest one wins.  URLs that
    the list blocks are the labelled cases to learn from, against all others
    (taking only listed URLs as known would make a whole top domain look bad
    because the list names a part of it).  An index from each
    mined rule's rarest token finds the rules a URL may fulfil.  Null urls and
    urls without host are allowed unless listed.  Repeated rows are judged
    alike, one by one.
    """
    c = F.col
    host, path = host_and_path(c("url").cast("string"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = named.withColumn("rule", listed_rule(rules, c("host"), c("path")))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(c("rule") == rule, F.lit(verdict)).otherwise(listed)
    judged = judged.withColumn("listed", listed).withColumn("tokens", url_tokens(c("host"), c("path")))
    mined = mine_rules(judged.select("tokens", F.coalesce(c("listed") == "block", F.lit(False)).alias("blocked")),
                       min_support, min_confidence)

    # URLs of one host and path words are matched once.
    open_sets = judged.filter("rule is null").groupBy("tokens").agg(F.count(F.lit(1)).alias("urls"))
    uses = open_sets.select(F.explode("tokens").alias("token"), "urls").groupBy("token").agg(F.sum("urls").alias("urls"))
    numbered = mined.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
    index = numbered.join(uses, "token").groupBy("rule_tokens", "confidence").agg(
        F.min_by("token", F.struct("urls", "token")).alias("token"), F.count(F.lit(1)).alias("met")).filter(
        c("met") == F.size("rule_tokens"))
    hits = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))
    verdict = F.coalesce("listed", F.when(c("confidence").isNotNull(), F.lit("block")), F.lit("allow"))
    columns = ["page_id", "host", "path", "rule", verdict.alias("verdict"), "confidence"]
    decided = judged.filter("rule is null").join(broadcast_if_small(hits), "tokens", "left").select(*columns)
    return decided.union(judged.filter("rule is not null").withColumn("confidence", F.lit(None).cast("double")).select(*columns))
