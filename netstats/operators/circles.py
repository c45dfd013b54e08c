"""Money that comes back: gifts in date order that form a circle of people.

Only people who both give and receive can be on a circle, which leaves out
one-sided givers such as a party committee, however many gifts they make. The
rest are ranked by how many gifts they take part in. A circle is two paths that
leave and reach its highest member and meet halfway, and both only run through
lower ones. So the busiest people end paths but are never in the middle of one,
where each of their gifts in would meet each of their gifts out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize
from netstats.operators.numbering import number_rows, replace_ends

TRIMS = 3  # each leaves out people whose only givers or recipients were left out before


def _mutual(gifts: DataFrame) -> DataFrame:
    """Gifts between people who both give and receive."""
    givers = gifts.select(F.col("giver").alias("taker")).distinct()
    takers = gifts.select(F.col("taker").alias("giver")).distinct()
    return gifts.join(givers, "taker", "left_semi").join(takers, "giver", "left_semi")


def _ranked(gifts: DataFrame) -> DataFrame:
    """``(src, dst, gift)``: each gift between people's numbers, which rise with their gifts."""
    busy = (gifts.select(F.explode(F.array("giver", "taker")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("n")).select("n", "id"))
    gift = F.struct("entry_id", F.col("giver").alias("person"), "donation_date", "amount")
    return materialize(replace_ends(gifts.select(F.col("giver").alias("src"), F.col("taker").alias("dst"),
                                                 gift.alias("gift")), number_rows(busy), []))


def _paths(steps: DataFrame, near: str, far: str, length: int) -> list[DataFrame]:
    """``(top, end, others, gifts)``: paths of 1 to ``length`` gifts between ``top`` and lower people.

    They lead from ``top`` to ``end`` if ``near`` is ``src``, and the other way if it is ``dst``.
    """
    paths = [steps.where(F.col(near) > F.col(far)).select(
        F.col(near).alias("top"), F.col(far).alias("end"), F.array(far).alias("others"),
        F.array("gift").alias("gifts"))]
    for _ in range(length - 1):
        longer = paths[-1].join(steps, (F.col("end") == F.col(near)) & (F.col(far) < F.col("top")))
        gifts = ("gifts", F.array("gift")) if near == "src" else (F.array("gift"), "gifts")
        paths.append(materialize(longer.where(~F.array_contains("others", F.col(far))).select(
            "top", F.col(far).alias("end"), F.concat("others", F.array(far)).alias("others"),
            F.concat(*gifts).alias("gifts"))))
    return paths


def _close(there: DataFrame, back: DataFrame) -> DataFrame:
    """``(gifts)`` of the circles that leave their highest member one way and return another."""
    b = back.select("top", "end", F.col("others").alias("_others"), F.col("gifts").alias("_gifts"))
    return (there.join(b, ["top", "end"]).where(F.size(F.array_intersect("others", "_others")) == 1)
            .select(F.concat("gifts", "_gifts").alias("gifts")))


def _in_date_order(circles: DataFrame) -> DataFrame:
    """Circles turned so that no gift is dated before the one before it; others are left out."""
    places = "sequence(0, size(gifts) - 1)"
    before = "gifts[(i + size(gifts) - 1) % size(gifts)]"
    earlier = f"filter({places}, i -> gifts[i].donation_date < {before}.donation_date)"
    smallest = f"filter({places}, i -> gifts[i].entry_id = array_min(gifts.entry_id))"
    return (circles.withColumn("starts", F.expr(earlier)).where("size(starts) < 2")
            .select("gifts", F.explode(F.expr(f"IF(size(starts) = 1, starts, {smallest})")).alias("start"))
            .selectExpr("concat(slice(gifts, start + 1, size(gifts)), slice(gifts, 1, start)) AS gifts"))


def money_circles(receipts: DataFrame, max_people: int = 5) -> DataFrame:
    """``(entry_ids, people, n_people, first_date, last_date, min_amount)`` of every circle.

    ``receipts (entry_id, donor_id, recipient_id, donation_date, amount)`` holds
    each gift once. A circle has 3 to ``max_people`` gifts, each to the giver of
    the next and none dated before the one before it; the last goes to the first
    giver. Where all are of one day, it starts with its smallest ``entry_id``.
    """
    if max_people < 3:
        raise ValueError("a circle has at least three people")
    gifts = receipts.where("donation_date IS NOT NULL AND donor_id <> recipient_id").select(
        F.col("donor_id").alias("giver"), F.col("recipient_id").alias("taker"), "entry_id", "donation_date",
        "amount")
    for _ in range(TRIMS):
        gifts = materialize(_mutual(gifts))
    steps = _ranked(gifts)
    there = _paths(steps, "src", "dst", (max_people + 1) // 2)
    back = _paths(steps, "dst", "src", max_people // 2)
    circles = reduce(DataFrame.unionByName, [_close(there[(n + 1) // 2 - 1], back[n // 2 - 1])
                                             for n in range(3, max_people + 1)])
    return _in_date_order(circles).select(
        F.col("gifts.entry_id").alias("entry_ids"), F.col("gifts.person").alias("people"),
        F.size("gifts").alias("n_people"), F.col("gifts")[0]["donation_date"].alias("first_date"),
        F.element_at("gifts", -1)["donation_date"].alias("last_date"),
        F.array_min("gifts.amount").alias("min_amount"))
