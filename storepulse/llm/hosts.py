"""Filter URLs by rules, and by the reputation of their hosts where no rule fits.

A page that a rule fits is a judged outcome: blocked or allowed.  The share of blocked
pages of a host is estimated from its own outcomes and from those around it: a
beta-binomial prior is handed down from all pages to the suffix (``org``), to the
registered domain (``example.org``) and to the host.  How strongly each level leans on the
one above is learned from how much its members differ.  A host is blocked only if even the
lower bound of its posterior is high, so little evidence never blocks anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second labels under which two-letter country domains register names, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
SPLITS = 32  # parts that the rows of one host, domain or suffix are dealt to in a join


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (rule, verdict) that fits, else null.

    ``rules`` is a list kept by hand, of (verdict, rule) like ``("block", "example.org/es/")``.
    A rule holds for its host with all subdomains and for paths that begin with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        name = name.translate(str.maketrans(UPPER, LOWER))
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _domain_and_suffix(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of each host; a numeric address is its own domain."""
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    numeric = F.col("name").rlike(r"^[\d.]+$|^\[")
    shared = F.col("labels") >= 3
    shared &= F.length(F.substring_index("name", ".", -1)) == 2
    shared &= F.substring_index(F.substring_index("name", ".", -2), ".", 1).isin(*SHARED_LABELS)
    return (hosts.withColumn("name", name).withColumn("labels", F.size(F.split("name", r"\.")))
            .withColumn("domain", F.when(numeric, F.col("name")).when(shared, F.substring_index("name", ".", -3))
                        .otherwise(F.substring_index("name", ".", -2)))
            .withColumn("suffix", F.when(numeric, "").when(shared, F.substring_index("name", ".", -2))
                        .otherwise(F.substring_index("name", ".", -1)))
            .drop("name", "labels"))


def _salted_join(rows: DataFrame, table: DataFrame, key: str, salt: Column) -> DataFrame:
    """Left join of ``rows`` to the smaller ``table``; each key of ``rows`` is dealt to many tasks."""
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    return (rows.withColumn("_part", F.pmod(F.xxhash64(salt), F.lit(SPLITS)).cast("int"))
            .join(copies, [key, "_part"], "left").drop("_part"))


def _leaning(members: DataFrame) -> float:
    """How many outcomes the level above counts for: the prior strength of a beta-binomial fit by moments.

    ``members`` has n outcomes, k of them blocked, and the share ``above`` expected from the level above.
    """
    r = members.where("n > 1").selectExpr(
        "sum(pow(k - n * above, 2) - n * above * (1 - above)) AS spread", "sum(n * (n - 1D) * above * (1 - above)) AS most").first()
    alike = min(max(r.spread / r.most, 0.001), 0.999) if r.most else 0.5
    return (1 - alike) / alike


def host_reputations(outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """(host, n, k, share, low) for each host of ``outcomes`` (host, blocked), whose ``blocked`` may be null.

    ``share`` is the expected share of blocked pages and ``low`` the bound that it exceeds
    with the given ``certainty`` in standard deviations (1.645: 95 %).  Rows with a null
    outcome only name a host; it then takes the reputation of its domain.
    """
    spark = outcomes.sparkSession
    folder = new_run_dir(spark, "hosts")
    counted = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.count(F.when(F.col("blocked"), 1)).alias("k"))
    _domain_and_suffix(counted).write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")

    whole = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    above = ((whole.k or 0) + 0.5) / ((whole.n or 0) + 1)
    tables = {"suffix": hosts.groupBy("suffix"), "domain": hosts.groupBy("domain", "suffix")}
    level = tables["suffix"].agg(F.sum("n").alias("n"), F.sum("k").alias("k")).withColumn("above", F.lit(above))
    for name in ("suffix", "domain", "host"):
        if name != "suffix":
            parent = "suffix" if name == "domain" else "domain"
            members = hosts if name == "host" else tables[name].agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
            level = _salted_join(members, level.select(parent, F.col("share").alias("above")), parent, F.col(name))
        strength = _leaning(level)
        level = level.withColumn("share", (F.col("k") + strength * F.col("above")) / (F.col("n") + strength))
        level.write.parquet(f"{folder}/{name}")
        level = spark.read.parquet(f"{folder}/{name}")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return level.select("host", "n", "k", "share", (F.col("share") - certainty * deviation).alias("low"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """Add to each row of ``pages`` (page_id, url) its host, path, rule and verdict.

    The longest rule that fits decides.  Without one, a page is blocked if the lower bound
    of its host's share of blocked pages is at least ``threshold``.  A null url, or one
    without ``://``, has an empty host and path, which count as one host.  Repeated rows
    are judged each; columns other than page_id and url are not used.
    """
    located = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
               .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    reputations = host_reputations(located.select("host", (F.col("found.verdict") == "block").alias("blocked")))
    bad = reputations.where(F.col("low") >= threshold).select("host", F.lit("block").alias("by_host"))
    return (_salted_join(located, bad, "host", F.col("page_id"))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict")))
