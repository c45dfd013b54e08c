"""Approximate reports stay within their stated error of the exact values."""

import os

from pyspark.sql import functions as F

from netstats.plans import finance, inputs


def test_distinct_donors_estimate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.city_code: (r.n_donors_estimate, r.n_receipts)
           for r in finance.approx_distinct_donors_by_city(spark, folder).collect()}
    exact = {r.city_code: (r.n, r.m) for r in inputs.valid_receipts(
        spark, folder, ["city_code", "donor_id"]).groupBy("city_code").agg(
        F.count_distinct("donor_id").alias("n"), F.count(F.lit(1)).alias("m")).collect()}
    assert set(est) == set(exact)
    close = 0
    for city, (n, m) in exact.items():
        e, receipts = est[city]
        assert receipts == m
        if n <= 100:
            assert e == n
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_amount_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.party: r for r in finance.amount_quantiles_by_party(spark, folder).collect()}
    reg = finance.candidate_registry(spark, folder).where(F.col("party").isNotNull()) \
        .select(F.col("tax_id").alias("recipient_id"), "party")
    amounts = (inputs.valid_receipts(spark, folder, ["recipient_id", "amount"])
               .join(reg, "recipient_id").groupBy("party")
               .agg(F.sort_array(F.collect_list("amount")).alias("a")).collect())
    assert set(got) == {r.party for r in amounts}
    for r in amounts:
        values, n = r.a, len(r.a)
        row = got[r.party]
        assert row.n_receipts == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_shared_donor_pairs_blocks_match_single_block(spark, data_root):
    """Splitting donors into many blocks gives the same pairs as one block per donor."""
    from tests.reference import rows_of_spark
    folder = os.path.join(data_root, "sf0.01")
    whole = rows_of_spark(finance.shared_donor_pairs(spark, folder, block_size=1 << 30))
    split = rows_of_spark(finance.shared_donor_pairs(spark, folder, block_size=3))
    assert whole == split and whole
