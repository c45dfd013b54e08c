"""Allow and block decisions for web pages, by rules and by trust along host links.

Rules name a host and a path. Pages without a rule are judged by their host.
Hosts that rules vouch for pass on trust along the links they set
(personalised PageRank); hosts that rules block pass on distrust against the
direction of links, to those that link to them. A host is blocked when distrust
makes up more than a given share of what reaches it.

Links between hosts come from absolute links in the pages. A subdomain and the
nearest host above it that has pages are linked both ways, since one party
controls both.

Nulls and odd rows: a url that is null or has no ``://`` has an empty host and
path; no rule fits it. A null page has no links. Repeated rows are judged
alike; their links count once. Extra columns are ignored. An empty table gives
no rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import RoundStore, materialize

URL_PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
LINKED_HOST = r"""(?i)<a\s[^<>]*?href\s*+=\s*+["']?\s*+(?:https?+:)?+//([^/?#"'\s<>]++)"""

DAMPING = 0.85  # part of a host's score that it passes on
STEPS = 8  # steps of the iteration in one written round
SETTLED = 1e-6  # scores that move by no more than this part in a written round count as settled


def _host(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def judge_by_rules(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` with null for pages that no rule fits.

    A rule such as ``example.net/en/`` fits the host, its subdomains and every
    path that starts with the rule's. The longest fitting rule decides.
    """
    parts = pages.select(
        "page_id", _host(F.coalesce(F.regexp_extract("url", URL_PARTS, 1), F.lit(""))).alias("host"),
        F.coalesce(F.regexp_extract("url", URL_PARTS, 2), F.lit("")).alias("path"))
    rules = sorted([*((r, "allow") for r in allow), *((r, "block") for r in block)],
                   key=lambda r: (-len(r[0]), r))
    rule = verdict = F.lit(None).cast("string")
    for text, decision in reversed(rules):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return parts.withColumns({"rule": rule, "verdict": verdict})


def page_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: hosts joined by an absolute link on some page, each pair once."""
    found = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
    return (pages.select(_host(F.regexp_extract("url", URL_PARTS, 1)).alias("src"),
                         F.explode(found).alias("dst"))
            .select("src", _host(F.col("dst")).alias("dst"))
            .where("src <> '' AND src <> dst").distinct())


def subdomain_links(hosts: DataFrame) -> DataFrame:
    """``(src, dst)`` both ways between each host and the nearest host above it that occurs."""
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 2, F.size(labels)), "."))).alias("above"))
    pairs = (above.where("above <> ''").join(hosts.select(F.col("host").alias("above")), "above")
             .groupBy("host").agg(F.max_by("above", F.length("above")).alias("above")))
    return pairs.select(F.explode(F.array(
        F.struct(F.col("host").alias("src"), F.col("above").alias("dst")),
        F.struct(F.col("above").alias("src"), F.col("host").alias("dst")))).alias("l")).select("l.*")


def seed_hosts(judged: DataFrame) -> DataFrame:
    """``(host, trusted, blocked)`` as 0 or 1, from the pages that rules decide.

    A host is trusted when rules allow some of its pages and block none. It is
    blocked when rules block most of its pages; one blocked section does not
    condemn the rest.
    """
    allowed, blocked = (F.count(F.when(F.col("verdict") == v, 1)) for v in ("allow", "block"))
    return (judged.where("host <> ''").groupBy("host")
            .agg(allowed.alias("a"), blocked.alias("b"), F.count(F.lit(1)).alias("n"))
            .select("host", F.expr("a > 0 AND b = 0").cast("double").alias("trusted"),
                    F.expr("2 * b > n").cast("double").alias("blocked")))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(host, trust, distrust)``: seeds passed on along and against the links.

    A host divides the trust it passes on among the hosts it links to, and the
    distrust among those that link to it. Scores start with the host's own part
    and only grow; the loop ends when all of them have settled, however far
    that takes them.
    """
    n_out = links.groupBy(F.col("src").alias("giver")).agg((damping / F.count(F.lit(1))).alias("part"))
    n_in = links.groupBy(F.col("dst").alias("giver")).agg((damping / F.count(F.lit(1))).alias("part"))
    none = F.lit(0.0)
    along = links.select(F.col("src").alias("giver"), F.col("dst").alias("host")).join(n_out, "giver")
    against = links.select(F.col("dst").alias("giver"), F.col("src").alias("host")).join(n_in, "giver")
    arcs = materialize(
        along.select("giver", "host", F.col("part").alias("t"), none.alias("d"))
        .unionByName(against.select("giver", "host", none.alias("t"), F.col("part").alias("d"))))
    targets = seeds.join(links.select(F.explode(F.array("src", "dst")).alias("host")).distinct(),
                         "host", "full").na.fill(0.0)
    base = materialize(targets.select("host", ((1 - damping) * F.col("trusted")).alias("trust"),
                                      ((1 - damping) * F.col("blocked")).alias("distrust")))

    def step(state: DataFrame) -> DataFrame:
        sent = (arcs.join(state.withColumnRenamed("host", "giver"), "giver")
                .select("host", (F.col("t") * F.col("trust")).alias("trust"),
                        (F.col("d") * F.col("distrust")).alias("distrust")))
        return sent.unionByName(base).groupBy("host").agg(F.sum("trust").alias("trust"),
                                                          F.sum("distrust").alias("distrust"))

    moved = ((F.col("trust") - F.col("t0") > SETTLED * F.col("trust"))
             | (F.col("distrust") - F.col("d0") > SETTLED * F.col("distrust")))
    state, store, index, n_moved = base, RoundStore(), 0, 0 if arcs.isEmpty() else 1
    while n_moved:
        later = state
        for _ in range(STEPS):
            later = step(later)
        both = later.join(state.select("host", F.col("trust").alias("t0"), F.col("distrust").alias("d0")), "host")
        state, n_moved = store.save(both, index, moved, ["host", "trust", "distrust"])
        index += 1
    return state


def judge_pages(pages: DataFrame, allow: list[str], block: list[str],
                threshold: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust_share)`` for every page.

    ``verdict`` is the rule's, else ``block`` when distrust is more than
    ``threshold`` of the host's trust and distrust together, else ``allow``.
    """
    judged = judge_by_rules(pages, allow, block)
    seeds = materialize(seed_hosts(judged))
    links = materialize(page_links(pages).unionByName(subdomain_links(seeds.select("host"))).distinct())
    share = F.try_divide(F.col("distrust"), F.col("trust") + F.col("distrust"))
    scores = spread(seeds, links).select("host", share.alias("distrust_share"))
    by_host = F.when(F.col("distrust_share") > threshold, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        "distrust_share")
