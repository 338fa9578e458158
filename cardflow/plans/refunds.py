"""Matching refunds and reversals with the purchases they give back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import join_dealt
from cardflow.operators.versions import current_purchases

BITS = 61  # of an amount in cents plus 2**60, which makes every decimal(18,2) positive


def returnable(purchases: DataFrame) -> DataFrame:
    """Current approved operations that have all that is needed to match them."""
    columns = ["account_id", "merchant_id", "amount_usd", "purchased_at"]
    ops = current_purchases(purchases, [*columns, "op_type", "status"]).where(
        (F.col("status") == "approved") & F.col("op_type").isin("purchase", "refund", "reversal"))
    for c in columns:
        ops = ops.where(F.col(c).isNotNull())
    return ops.select("purchase_id", *columns, (F.col("op_type") != "purchase").alias("is_return"))


def _ranges(is_return: Column, cents: Column) -> Column:
    """Ranges of amounts: those that hold a purchase, or those that make up "at least" a return.

    An amount is above another if, at some bit, it has a 1 where the other has a 0 and all higher
    bits agree. So a purchase is at least as large as a return exactly if they share one range.
    """
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    prefix = lambda k: F.call_function("shiftright", cents, k)
    odd = lambda k: F.pmod(prefix(k), F.lit(2)) == 1
    span = lambda k, p: F.struct(k.alias("bit"), p.alias("prefix"))
    above = F.transform(F.filter(bits, lambda k: ~odd(k)), lambda k: span(k, prefix(k) + 1))
    own = F.transform(F.filter(bits, odd), lambda k: span(k, prefix(k)))
    return F.concat(F.array(span(F.lit(-1), cents)), F.when(is_return, above).otherwise(own))


def refund_matching(ops: DataFrame) -> DataFrame:
    """Each return with the latest earlier purchase that can cover it, and what that gave back so far.

    ``ops`` comes from ``returnable`` and is read several times, so it should be a stored table.
    Purchases and returns of an account and merchant meet per range of amounts, so that a search
    for "the latest of at least this amount" is a look at the row before, whatever their number.
    """
    pair = F.xxhash64("account_id", "merchant_id")
    returns, bought = (ops.where(c).withColumn("pair", pair) for c in ("is_return", "NOT is_return"))
    bought = join_dealt(bought, returns.select("pair").distinct(), "pair", "purchase_id", "left_semi")
    cents = (F.col("amount_usd") * 100).cast("long") + F.lit(1 << (BITS - 1))
    rows = returns.unionByName(bought).withColumn("cents", cents).withColumn(
        "range", F.explode(_ranges(F.col("is_return"), F.col("cents"))))
    before = Window.partitionBy("account_id", "merchant_id", "range").orderBy(
        "purchased_at", "purchase_id").rowsBetween(Window.unboundedPreceding, -1)
    purchase = F.when(~F.col("is_return"), F.struct("purchased_at", "purchase_id", "amount_usd"))
    found = rows.withColumn("of", F.last(purchase, ignorenulls=True).over(before)).where(
        "is_return").groupBy("purchase_id", "account_id", "amount_usd", "purchased_at").agg(
        F.max("of").alias("of"))
    # Returns without a purchase get a group each, so they do not meet in one task.
    group = F.coalesce(F.col("of.purchase_id"), -F.col("purchase_id") - 1)
    so_far = Window.partitionBy(group).orderBy("purchased_at", "purchase_id").rowsBetween(
        Window.unboundedPreceding, 0)
    returned = F.when(F.col("of").isNotNull(), F.sum("amount_usd").over(so_far).cast("decimal(28,2)"))
    return found.withColumn("returned_usd", returned).select(
        F.col("purchase_id").alias("refund_id"), "account_id", "amount_usd",
        F.col("of.purchase_id").alias("original_purchase_id"), "returned_usd",
        (F.col("returned_usd") > F.col("of.amount_usd")).alias("excessive"))
