"""Campaign-finance reports over valid receipts and the candidate registry.

All of these are single-pass aggregations or equi-joins: partial aggregation
runs before every shuffle, so the party committee that appears on a tenth of
all receipts is combined on the map side, and the registry (one row per
candidate) is joined by key rather than collected.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netstats.functions.text import normalize_name
from netstats.operators import circles, odds
from netstats.operators.iterate import materialize
from netstats.plans import inputs
from netstats.plans.inputs import DEFAULT_CITY
from netstats.sources.receipts import receipt_reason
from netstats.sources.registry import candidate_registry as registry_rows
from netstats.sources.registry import registry_details
from netstats.sources.registry import registry_conflicts as conflicts_of
from netstats.sources.saved_tables import save_table
from netstats.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"

# donor_kind values of the receipts feed, one per income origin.
OWN_RESOURCES = "RECURSOS PROPRIOS"
PERSONS = "RECURSOS DE PESSOAS FISICAS"
PARTY = "PARTIDO POLITICO"
OTHER_CANDIDATES = "RECURSOS DE OUTROS CANDIDATOS"


def _money(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def candidate_registry(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per registered tax id across all cities, as table ``candidates`` below ``output``."""
    output = output or inputs.scratch_folder(spark, "candidate_registry")
    return save_table(registry_rows(inputs.candidacies(spark, folder)), os.path.join(output, "candidates"))


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids whose accepted registry lines disagree."""
    return conflicts_of(inputs.candidacies(spark, folder))


def donor_totals(spark: SparkSession, folder: str) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["donor_id", "recipient_id", "amount",
                                              "donation_date"])
    return r.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count_distinct("recipient_id").alias("n_recipients"),
        F.min("donation_date").alias("first_date"),
        F.max("donation_date").alias("last_date"))


def recipient_funding_profile(spark: SparkSession, folder: str) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "donor_kind", "amount"])
    kind = F.col("donor_kind")

    def part(match):
        return _money(F.when(match, F.col("amount")))

    known = kind.isin(OWN_RESOURCES, PERSONS, PARTY, OTHER_CANDIDATES)
    return r.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        part(kind == OWN_RESOURCES).alias("own_amount"),
        part(kind == PERSONS).alias("persons_amount"),
        part(kind == PARTY).alias("party_amount"),
        part(kind == OTHER_CANDIDATES).alias("candidates_amount"),
        part(kind.isNull() | ~known).alias("other_amount"))


def top_donors_per_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k donors per municipality; the group limit is applied before the shuffle."""
    r = inputs.valid_receipts(spark, folder, ["city_code", "donor_id", "amount"])
    totals = r.groupBy("city_code", "donor_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    w = Window.partitionBy("city_code").orderBy(F.desc("total_amount"), "donor_id")
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("city_code", F.col("rank").cast("int"), "donor_id", "total_amount"))


def hub_donors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k donors with the most distinct recipients (a top-k, not a full sort)."""
    per_src = inputs.donation_edges(spark, folder).groupBy("src").agg(
        F.count(F.lit(1)).alias("n_recipients"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    top = per_src.orderBy(F.desc("n_recipients"), F.desc("total_amount"), "src").limit(k)
    w = Window.orderBy(F.desc("n_recipients"), F.desc("total_amount"), "src")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("src").alias("donor_id"), "n_recipients", "total_amount")


def reciprocal_donation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    m = inputs.donation_edges(spark, folder)
    fwd = m.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("amount").alias("amount_ab"))
    back = m.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("amount").alias("amount_ba"))
    return fwd.join(back, ["a", "b"]).select("a", "b", "amount_ab", "amount_ba")


def _registered(spark: SparkSession, folder: str) -> DataFrame:
    return registry_rows(inputs.candidacies(spark, folder))


def _party_edges(spark: SparkSession, folder: str) -> DataFrame:
    reg = _registered(spark, folder).where(F.col("party").isNotNull())
    m = inputs.donation_edges(spark, folder)
    return (m.join(reg.select(F.col("tax_id").alias("src"), F.col("party").alias("src_party")), "src")
            .join(reg.select(F.col("tax_id").alias("dst"), F.col("party").alias("dst_party"),
                             F.col("city").alias("dst_city")), "dst"))


def party_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _party_edges(spark, folder).groupBy("src_party", "dst_party").agg(
        F.count(F.lit(1)).alias("n_edges"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def party_homophily(spark: SparkSession, folder: str) -> DataFrame:
    e = _party_edges(spark, folder)
    return (e.groupBy(F.col("dst_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count(F.when(F.col("src_party") == F.col("dst_party"), 1)).alias("n_same_party"))
        .withColumn("same_party_share",
                    F.col("n_same_party").cast("double") / F.col("n_edges").cast("double")))


def cross_city_donations(spark: SparkSession, folder: str) -> DataFrame:
    reg = _registered(spark, folder).where(F.col("city").isNotNull())
    r = inputs.valid_receipts(spark, folder, ["donor_id", "recipient_id", "amount"]) \
        .where(F.col("donor_id") != F.col("recipient_id"))
    joined = (r.join(reg.select(F.col("tax_id").alias("donor_id"),
                                F.col("city").alias("donor_city")), "donor_id")
              .join(reg.select(F.col("tax_id").alias("recipient_id"),
                               F.col("city").alias("recipient_city")), "recipient_id")
              .where(F.col("donor_city") != F.col("recipient_city")))
    return joined.groupBy("donor_city", "recipient_city").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def self_funding_share(spark: SparkSession, folder: str) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["donor_id", "recipient_id", "amount"])
    agg = r.groupBy("recipient_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        _money(F.when(F.col("donor_id") == F.col("recipient_id"), F.col("amount")))
        .alias("own_amount"))
    return agg.withColumn("own_share", F.when(
        F.col("total_amount") != 0,
        F.col("own_amount").cast("double") / F.col("total_amount").cast("double")))


def donor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Donors whose name is typed in several ways and their distinct normal forms.

    Names are first reduced to distinct (donor, name) pairs on the JVM, so the
    Unicode normalisation helper only sees each raw spelling once per donor.
    """
    r = inputs.valid_receipts(spark, folder, ["donor_id", "donor_name"]) \
        .where(F.col("donor_name").isNotNull())
    names = r.select("donor_id", "donor_name").distinct()
    several = names.groupBy("donor_id").agg(F.count(F.lit(1)).alias("n_raw_names")) \
        .where(F.col("n_raw_names") > 1)
    normal = (names.join(several.select("donor_id"), "donor_id", "left_semi")
              .withColumn("normal", normalize_name(F.col("donor_name"))))
    forms = normal.groupBy("donor_id").agg(
        F.count_distinct("normal").alias("n_normalized_names"),
        F.min("normal").alias("normalized_name"))
    return several.join(forms, "donor_id").select(
        "donor_id", "n_raw_names", "n_normalized_names", "normalized_name")


def reused_receipt_numbers(spark: SparkSession, folder: str) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "receipt_no", "donor_id", "amount"]) \
        .where(F.col("receipt_no").isNotNull())
    return (r.groupBy("recipient_id", "receipt_no").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("donor_id").alias("n_donors"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
        .where(F.col("n_entries") > 1))


def unregistered_recipients(spark: SparkSession, folder: str) -> DataFrame:
    reg = inputs.candidacies(spark, folder).select(F.col("tax_id").alias("recipient_id"))
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "amount"])
    return (r.join(reg, "recipient_id", "left_anti").groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("amount").cast(MONEY_SUM).alias("total_amount")))


def candidates_without_receipts(spark: SparkSession, folder: str) -> DataFrame:
    reg = _registered(spark, folder)
    got = inputs.valid_receipts(spark, folder, ["recipient_id"]) \
        .select(F.col("recipient_id").alias("tax_id"))
    return reg.join(got, "tax_id", "left_anti").select("tax_id", "city", "party", "office")


def cumulative_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "donation_date", "amount"]) \
        .where(F.col("donation_date").isNotNull())
    daily = r.groupBy("recipient_id", "donation_date").agg(
        F.sum("amount").cast(MONEY_SUM).alias("day_amount"),
        F.count(F.lit(1)).alias("day_receipts"))
    w = (Window.partitionBy("recipient_id").orderBy("donation_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("recipient_id", "donation_date", "day_amount", "day_receipts",
                        F.sum("day_amount").over(w).cast(MONEY_SUM).alias("cumulative_amount"),
                        F.sum("day_receipts").over(w).cast("bigint").alias("cumulative_receipts"))


def late_filed_receipts(spark: SparkSession, folder: str, max_lag_days: int = 15) -> DataFrame:
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "donation_date", "filed_at"]) \
        .where(F.col("donation_date").isNotNull())
    # Calendar day of the filing in UTC, whatever the session time zone.
    filed_day = F.date_from_unix_date(F.floor(F.unix_seconds("filed_at") / 86400).cast("int"))
    lag = F.datediff(filed_day, F.col("donation_date"))
    return (r.select("entry_id", "recipient_id", "donation_date", "filed_at",
                     lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days))


def approx_distinct_donors_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct donors per city from a theta sketch.

    A sketch keeps up to 4,096 donor hashes, so smaller cities are exact and
    larger ones have a standard error of about 1.6%.
    """
    r = inputs.valid_receipts(spark, folder, ["city_code", "donor_id"])
    return r.groupBy("city_code").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("donor_id", 12)).cast("bigint")
        .alias("n_donors_estimate"),
        F.count(F.lit(1)).alias("n_receipts"))


def amount_quantiles_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile amount per recipient party (Greenwald–Khanna sketch)."""
    reg = _registered(spark, folder).where(F.col("party").isNotNull()) \
        .select(F.col("tax_id").alias("recipient_id"), "party")
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "amount"]).join(reg, "recipient_id")
    q = F.percentile_approx("amount", [0.5, 0.9], 10000)
    return (r.groupBy("party").agg(F.count(F.lit(1)).alias("n_receipts"), q.alias("q"))
            .select("party", "n_receipts", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def shared_donor_pairs(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                       min_shared: int = 2, block_size: int = 1024) -> DataFrame:
    """Pairs of a city's seeds funded by the same donors.

    Every donor contributes one row per pair of seeds it funds, with the two
    amounts; rows are then summed per pair (partially, before the shuffle).
    A donor funding d seeds is split into ceil(d / block_size) hash blocks of
    its seeds, and each pair of blocks is its own join key, so a hub donor's
    pairs are spread over many tasks instead of one. Donors with few seeds
    keep one block and are not replicated.
    """
    seeds, merged = inputs.city_tables(spark, folder, city)
    m = materialize(merged.join(seeds.select(F.col("id").alias("dst")), "dst", "left_semi"))
    # A seed with too few donors is in no pair, nor is a donor with one seed.
    funded = (m.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_shared).select("dst"))
    m = m.join(funded, "dst", "left_semi")
    fan = m.groupBy("src").agg(F.count(F.lit(1)).alias("d")).where("d > 1")
    blocked = (m.join(fan, "src")
               .withColumn("n_blocks", F.greatest(F.lit(1),
                                                  F.ceil(F.col("d") / F.lit(block_size))))
               .withColumn("block", F.pmod(F.hash("dst"), F.col("n_blocks"))))
    # Each row meets every block of its donor once: as the lower block on the
    # left side and as the higher block on the right side.
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    left = blocked.select("src", F.col("dst").alias("a"), F.col("amount").alias("amt_a"),
                          F.col("block").alias("lo"), other) \
        .where(F.col("lo") <= F.col("other")).withColumnRenamed("other", "hi")
    right = blocked.select("src", F.col("dst").alias("b"), F.col("amount").alias("amt_b"),
                           F.col("block").alias("hi"), other) \
        .where(F.col("other") <= F.col("hi")).withColumnRenamed("other", "lo")
    pairs = (left.join(right, ["src", "lo", "hi"])
             .where((F.col("lo") < F.col("hi")) | (F.col("a") < F.col("b")))
             .select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"),
                     (F.col("amt_a") + F.col("amt_b")).alias("amt"))
             .where(F.col("x") != F.col("y")))
    return (pairs.groupBy(F.col("x").alias("a"), F.col("y").alias("b")).agg(
        F.count(F.lit(1)).alias("n_shared"), F.sum("amt").cast(MONEY_SUM).alias("shared_amount"))
        .where(F.col("n_shared") >= min_shared))


def party_concentration_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each city's campaign income that its top party gave.

    A party committee is recognised by a party code that stands as a word in
    any name it was filed under; of several codes the smallest counts.
    """
    r = inputs.valid_receipts(spark, folder,
                              ["city_code", "donor_id", "donor_name", "donor_kind", "amount"])
    given = (r.where(F.col("donor_kind") == PARTY)
             .groupBy("city_code", "donor_id", "donor_name").agg(F.sum("amount").alias("amount")))
    codes = read_table(spark, folder, "parties").select(
        "party_code", F.upper("party_code").alias("word"))
    committees = (given.select("donor_id", "donor_name").distinct()
                  .select("donor_id", F.explode(F.split(F.upper("donor_name"), r"[^\p{L}\p{N}]+"))
                          .alias("word"))
                  .join(codes, "word").groupBy("donor_id").agg(F.min("party_code").alias("party")))
    by_party = (given.join(committees, "donor_id").groupBy("city_code", "party")
                .agg(F.sum("amount").alias("amount")))
    top = by_party.groupBy("city_code").agg(
        F.min(F.struct((-F.col("amount")).alias("minus"), F.col("party"))).alias("top"))
    totals = r.groupBy("city_code").agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    amount = F.coalesce(-F.col("top.minus"), F.lit(0)).cast(MONEY_SUM)
    return totals.join(top, "city_code", "left").select(
        "city_code", "total_amount", F.col("top.party").alias("top_party"),
        amount.alias("top_party_amount"),
        F.try_divide(amount.cast("double"), F.col("total_amount").cast("double"))
        .alias("top_party_share"))


def donor_retention_between_rounds(spark: SparkSession, folder: str,
                                   round_day: str = "2016-10-02") -> DataFrame:
    """Donors who gave both up to and after ``round_day``, with both periods' receipts."""
    r = inputs.valid_receipts(spark, folder, ["donor_id", "donation_date", "amount"]) \
        .where(F.col("donation_date").isNotNull())
    first = F.col("donation_date") <= F.lit(round_day).cast("date")
    return r.groupBy("donor_id").agg(
        F.count(F.when(first, 1)).alias("first_receipts"),
        _money(F.when(first, F.col("amount"))).alias("first_amount"),
        F.count(F.when(~first, 1)).alias("second_receipts"),
        _money(F.when(~first, F.col("amount"))).alias("second_amount"),
    ).where("first_receipts > 0 AND second_receipts > 0")


def funding_gap_by_candidate_group(spark: SparkSession, folder: str) -> DataFrame:
    """Income of candidates by office, gender and election result, unfunded ones included.

    Medians are exact. Candidates of one group with equal incomes are counted
    together before the group is sorted, so no group is held in memory.
    """
    group = ["office", "gender", "status"]
    income = inputs.valid_receipts(spark, folder, ["recipient_id", "amount"]) \
        .groupBy(F.col("recipient_id").alias("tax_id")) \
        .agg(F.sum("amount").cast(MONEY_SUM).alias("income"))
    candidates = registry_details(inputs.candidacies(spark, folder), group)
    equal = (candidates.join(income, "tax_id", "left")
             .groupBy(*group, F.coalesce("income", F.lit(0)).cast(MONEY_SUM).alias("amount"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("income").alias("funded")))
    whole = Window.partitionBy(*group)
    ranked = equal.select("*", F.sum("n").over(whole).alias("size"),
                          F.sum("n").over(whole.orderBy("amount")).alias("last"))
    lower, upper = (F.min(F.when(F.col("last") >= F.floor(place), F.col("amount"))).cast("double")
                    for place in ((F.col("size") + 1) / 2, F.col("size") / 2 + 1))
    return ranked.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("n_candidates"),
        F.sum("funded").cast("bigint").alias("n_funded"),
        F.sum(F.col("amount") * F.col("n")).cast(MONEY_SUM).alias("total_amount"),
        ((lower + upper) / 2).alias("median_amount"))


def pass_through_donations(spark: SparkSession, folder: str, max_days: int = 7,
                           min_share: float = 0.9) -> DataFrame:
    """Pairs of gifts where the receiver of one passed nearly all of it on within days.

    Gifts only meet when they agree on the middle person, a span of days and a
    band of amounts, so a person with very many gifts is spread over many
    small keys.
    """
    r = (inputs.valid_receipts(spark, folder, ["donor_id", "recipient_id", "amount", "donation_date"])
         .where("donation_date IS NOT NULL AND amount > 0 AND donor_id <> recipient_id")
         .withColumn("span", F.floor(F.unix_date("donation_date") / (max_days + 1)))
         # Amounts with as many binary digits form a band; halving an amount moves it by one.
         .withColumn("band", F.length(F.bin((F.col("amount") * 100).cast("bigint")))))
    bands = math.ceil(-math.log2(min_share))
    received = r.select(
        F.col("recipient_id").alias("via_id"), "span",
        F.explode(F.sequence(F.col("band") - bands, F.col("band"))).alias("band"),
        F.col("entry_id").alias("in_entry_id"), F.col("donor_id").alias("origin_id"),
        F.col("amount").alias("amount_in"), F.col("donation_date").alias("day_in"))
    given = r.select(
        F.col("donor_id").alias("via_id"),
        F.explode(F.array(F.col("span") - 1, F.col("span"))).alias("span"), "band",
        F.col("entry_id").alias("out_entry_id"), F.col("recipient_id").alias("final_id"),
        F.col("amount").alias("amount_out"), F.col("donation_date").alias("day_out"))
    days = F.datediff("day_out", "day_in")
    least = F.col("amount_in") * F.lit(Decimal(str(min_share)))
    return (received.join(given, ["via_id", "span", "band"])
            .where((F.col("origin_id") != F.col("final_id")) & days.between(0, max_days)
                   & F.col("amount_out").between(least, F.col("amount_in")))
            .select("in_entry_id", "out_entry_id", "origin_id", "via_id", "final_id",
                    days.alias("days"), "amount_in", "amount_out"))


def recover_missing_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Filings without a donor id, with the one donor known by the typed name, if there is one."""
    raw = read_table(spark, folder, "donation_receipts")
    reason = receipt_reason(F.col("donor_id"), F.col("recipient_id"), F.col("amount_text"))
    missing = raw.where(reason == "missing_donor").select("entry_id", "recipient_id", "donor_name").distinct()
    # Normal forms are upper case, so a nameless filing's own key matches no name
    # and the nameless ones do not all meet under one key.
    nameless = F.concat(F.lit("nameless "), F.col("entry_id").cast("string"))
    missing = (missing.withColumn("normal", normalize_name("donor_name"))
               .withColumn("normal", F.when(F.col("normal") != "", F.col("normal")).otherwise(nameless)))
    known = (inputs.valid_receipts(spark, folder, ["donor_id", "donor_name"])
             .where(F.col("donor_name").isNotNull()).select("donor_id", "donor_name").distinct()
             .select("donor_id", normalize_name("donor_name").alias("normal")).distinct()
             .groupBy("normal").agg(F.count(F.lit(1)).alias("n"), F.min("donor_id").alias("only")))
    return missing.join(known, "normal", "left").select(
        "entry_id", "recipient_id", "donor_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matches"),
        F.when(F.col("n") == 1, F.col("only")).alias("donor_id"))


def money_circles(spark: SparkSession, folder: str, max_people: int = 5) -> DataFrame:
    """Money that comes back to its giver: gifts in date order that form a circle of people."""
    return circles.money_circles(inputs.valid_receipts(
        spark, folder, ["donor_id", "recipient_id", "donation_date", "amount"]), max_people)


def income_by_office_party_state(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign income by office, party and state, with every subtotal and the grand total.

    The receipts are summed once per combination of values; all subtotals are
    drawn from these few sums. Distinct donors are merged as sketches, exact up
    to 4,096 and with a standard error of about 1.6% beyond.
    """
    kept = ["office", "party", "state"]
    r = inputs.valid_receipts(spark, folder, ["recipient_id", "donor_id", "city_code", "amount"])
    candidates = _registered(spark, folder).select(F.col("tax_id").alias("recipient_id"), "office", "party")
    towns = read_table(spark, folder, "municipalities").select("city_code", "state")
    per_recipient = r.groupBy("recipient_id", "city_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.theta_sketch_agg("donor_id", 12).alias("donors"))
    cells = (per_recipient.join(candidates, "recipient_id", "left").join(towns, "city_code", "left")
             .groupBy(*kept).agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"),
                                 F.theta_union_agg("donors", 12).alias("donors")))
    added_up = [F.grouping(c).cast("boolean").alias(f"all_{plural}")
                for c, plural in zip(kept, ("offices", "parties", "states"), strict=True)]
    return cells.cube(*kept).agg(
        *added_up, F.sum("n").cast("bigint").alias("n_receipts"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.theta_sketch_estimate(F.theta_union_agg("donors", 12)).cast("bigint").alias("n_donors"))


def election_odds_by_support(spark: SparkSession, folder: str) -> DataFrame:
    """How the odds of election go with office, gender, income, donors and recipients, each beside the others."""
    income = (inputs.valid_receipts(spark, folder, ["recipient_id", "amount"])
              .groupBy(F.col("recipient_id").alias("tax_id")).agg(F.sum("amount").cast("double").alias("sum")))
    ends = inputs.donation_edges(spark, folder).select(F.explode(F.array(
        F.struct(F.col("dst").alias("tax_id"), F.lit(1).alias("d"), F.lit(0).alias("r")),
        F.struct(F.col("src").alias("tax_id"), F.lit(0).alias("d"), F.lit(1).alias("r")))).alias("e"))
    links = ends.groupBy("e.tax_id").agg(F.sum("e.d").alias("d"), F.sum("e.r").alias("r"))

    def grown(column: str) -> F.Column:
        return F.log1p(F.coalesce(column, F.lit(0)).cast("double"))

    candidates = registry_details(inputs.candidacies(spark, folder), ["office", "gender", "status"])
    rows = (candidates.where("status IS NOT NULL").join(income, "tax_id", "left").join(links, "tax_id", "left")
            .select(F.coalesce(F.col("office") == "VEREADOR", F.lit(False)).cast("int").alias("council"),
                    F.coalesce(F.col("gender") == "FEMININO", F.lit(False)).cast("int").alias("woman"),
                    grown("sum").alias("income"), grown("d").alias("donors"), grown("r").alias("recipients"),
                    ((F.col("status") == "ELEITO") | F.col("status").startswith("ELEITO ")).cast("int")
                    .alias("elected")))
    terms = ["council", "woman", "income", "donors", "recipients"]
    weights = odds.fit_log_odds(rows, terms, "elected")
    return spark.createDataFrame([(t, None if weights is None else math.exp(weights[t])) for t in ["base", *terms]],
                                 "term string, odds_ratio double")
