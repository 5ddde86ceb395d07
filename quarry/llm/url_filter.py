"""Filter web pages by their address: rules first, then the reputation of the host.

Pages whose outcome is known, from rules or from labels, tell how bad a host
is. A host with few such pages borrows from its registered domain, that from its
suffix, and that from all pages: at each level a beta-binomial prior is centred
on the level above, and the spread of the outcomes themselves says how much it
weighs. A host is blocked only when the lower bound of its posterior is beyond
the limit, so that few pages never condemn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import materialize

ALLOW, BLOCK = "allow", "block"
# Host and path that a rule covers, and what it says.
RULES = [("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW),
         ("net/es/", BLOCK), ("net/fr/", BLOCK)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ["suffix", "domain", "host"]
LIMIT = 0.5       # share of bad pages beyond which a host is blocked
Z = 1.645         # standard deviations between the posterior's mean and its bound: 95%, one-sided


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)", 1))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part(r"^([^/?#]*)"), UPPER, LOWER), part(r"^[^/?#]*([^?#]*)")


def registered(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain of a host, its port aside; a numeric address is its own."""
    bare = F.regexp_replace(host, r":\d*$", "")
    last = [F.substring_index(bare, ".", -k) for k in (1, 2, 3)]
    # Country suffixes of two parts, as in example.co.uk.
    double = last[1].rlike(r"^(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$") & (last[1] != bare)
    number = bare.rlike(r"^[\d.]*$|^\[")
    return (F.when(number, bare).when(double, last[1]).otherwise(last[0]),
            F.when(number, bare).when(double, last[2]).otherwise(last[1]))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a host, which stands for its subdomains too, and the beginning of
    a path. Rules are tried one by one: keep the list to some hundreds.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host: ``host``, ``n``, ``bad``, ``share`` and ``bound``.

    ``outcomes`` has ``host``, the number ``n`` of its pages with a known outcome,
    0 included, and how many of these are ``bad``; rows of one host are added up.
    ``bound`` is the lower bound of ``share``. Null hosts are left out, null numbers count as 0.
    """
    suffix, domain = registered(F.col("host"))
    known = materialize(
        outcomes.where("host is not null").groupBy("host")
        .agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("n", "bad")])
        .select(suffix.alias("suffix"), domain.alias("domain"), "host", "n", "bad"), "host-outcomes")
    # What lies above a name sets its prior, the name's own pages left out: they count once.
    total = known.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "bad")]).first()
    top = [F.lit(value).alias(f"all_{c}") for c, value in zip(("n", "bad", "mean"), (*total, 0.5))]
    weight = 2.0  # pages that the prior counts as
    for depth, level in enumerate(LEVELS):
        keys = LEVELS[:depth + 1]
        rows = known if level == "host" else known.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        rows = rows.join(above, keys[:-1]) if depth else rows.select("*", *top)
        rows = materialize(rows.select(*keys, "n", "bad", (
            (weight * F.col("all_mean") + F.col("all_bad") - F.col("bad")) / (weight + F.col("all_n") - F.col("n"))).alias("mean")),
            f"{level}-outcomes")
        # How much more the outcomes of one name agree than chance has it: their intraclass correlation.
        n, bad, mean = (F.col(c) for c in ("n", "bad", "mean"))
        noise = n * mean * (1 - mean)
        excess, scale = rows.agg(F.sum((bad - n * mean) ** 2 - noise), F.sum(noise * (n - 1))).first()
        alike = min(max((excess or 0) / scale if scale else 0.5, 0.001), 0.5)
        weight = 1 / alike - 1
        above = rows.select(*keys, *[F.col(c).alias(f"all_{c}") for c in ("n", "bad", "mean")])
    share, pages = (weight * mean + bad) / (weight + n), weight + n
    return rows.select("host", "n", "bad", share.alias("share"),
                       (share - Z * F.sqrt(share * (1 - share) / (pages + 1))).alias("bound"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], limit: float = LIMIT, id_col: str = "page_id",
               url_col: str = "url", outcomes: DataFrame | None = None) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_share``.

    The longest rule decides; a page without one is blocked if its host's share
    of bad pages is above ``limit`` for sure. That is learnt from the pages that
    rules decide, and from ``outcomes`` (see ``host_reputation``) if given. Null
    addresses have an empty host and path. Other columns are not read, and
    repeated rows are judged each.
    """
    host, path = url_parts(F.col(url_col))
    judged = materialize(
        pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .select(id_col, "host", "path", "found.rule", F.col("found.verdict").alias("ruled")), "ruled-pages")
    known = judged.groupBy("host").agg(F.count("ruled").alias("n"), F.count_if(F.col("ruled") == BLOCK).alias("bad"))
    if outcomes is not None:
        known = known.unionByName(outcomes.select("host", "n", "bad"))
    # Written, so that Spark can split the join at a host with very many pages.
    hosts = materialize(host_reputation(known).select(
        "host", F.col("share").alias("bad_share"), (F.col("bound") > limit).alias("bad_host")), "host-reputation")
    own = F.when(F.col("bad_host"), BLOCK).otherwise(ALLOW)
    return judged.join(hosts, "host").select(
        id_col, "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "bad_share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages to keep, judged by their address alone."""
    return judge_urls(tables.read(spark, tables_dir, "pages"), RULES)
