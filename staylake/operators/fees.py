"""Order fee classification, de-duplication and reconciliation.

All fee work happens inside each order row with higher-order array
functions: an order's fee items never leave the row that holds them, so
none of these steps shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake import schemas

FEE_CATEGORIES = ("CLEANING", "AIRBNB_SERVICE", "SERVICE", "PET", "MANAGEMENT", "OTHER")

# Exact fee names that count as cleaning: an English label and two Arabic
# labels meaning "cleaning fee".
CLEANING_NAMES = ("Housekeeping fee", "رسوم التنظيف", "رسوم تنظيف")
# Exact Arabic label meaning "service fee".
SERVICE_NAMES = ("رسوم الخدمة",)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def fee_category_sql(name: str) -> str:
    """SQL of the category of a fee name; first matching rule wins (substrings over-match)."""
    n = f"lower({name})"
    return (f"CASE WHEN {n} LIKE '%clean%' OR {name} IN ({_sql_list(CLEANING_NAMES)}) THEN 'CLEANING' "
            f"WHEN {n} LIKE '%airbnb host service%' THEN 'AIRBNB_SERVICE' "
            f"WHEN {n} LIKE '%serv%' OR {name} IN ({_sql_list(SERVICE_NAMES)}) THEN 'SERVICE' "
            f"WHEN {n} LIKE '%pet%' THEN 'PET' "
            f"WHEN {n} LIKE '%management%' THEN 'MANAGEMENT' ELSE 'OTHER' END")


def fee_category(name: Column) -> Column:
    """Category of a fee name column."""
    n = F.lower(name)
    return (F.when(n.contains("clean") | name.isin(*CLEANING_NAMES), "CLEANING")
            .when(n.contains("airbnb host service"), "AIRBNB_SERVICE")
            .when(n.contains("serv") | name.isin(*SERVICE_NAMES), "SERVICE")
            .when(n.contains("pet"), "PET")
            .when(n.contains("management"), "MANAGEMENT")
            .otherwise("OTHER"))


# Priority of a fee item: 1 locked and positive, 2 editable and positive,
# 3 locked, 4 anything else. Locked means isEditable is false.
_PRIORITY_SQL = ("CASE WHEN x.isEditable = false AND x.grossAmount > 0 THEN 1 "
                 "WHEN x.isEditable = true AND x.grossAmount > 0 THEN 2 "
                 "WHEN x.isEditable = false THEN 3 ELSE 4 END")


def with_fee_items(orders: DataFrame) -> DataFrame:
    """Add ``_fees`` (parsed fees) and ``fee_items``: otherFees with 0-based
    position, amount, lock flag and priority."""
    o = orders.withColumn("_fees", F.from_json("fees", schemas.ORDER_FEES))
    return o.withColumn("fee_items", F.expr(
        "transform(coalesce(_fees.otherFees, array()), (x, i) -> named_struct("
        "'position', i, 'name', x.name, 'amount', x.grossAmount, 'is_editable', x.isEditable, "
        f"'priority', {_PRIORITY_SQL}))"))


# An item is kept when no other item of the same exact name (nulls equal)
# ranks before it: better priority, or equal priority and lower position.
KEPT_ITEMS_SQL = (
    "filter(fee_items, x -> NOT exists(fee_items, y -> y.name <=> x.name AND "
    "(y.priority < x.priority OR (y.priority = x.priority AND y.position < x.position))))")


def classify_fees(orders: DataFrame) -> DataFrame:
    """One row per fee item: order, position, name and category."""
    o = with_fee_items(orders)
    return (o.select(F.col("uid").alias("order_uid"), F.explode("fee_items").alias("f"))
            .select("order_uid", F.col("f.position").alias("position"),
                    F.col("f.name").alias("name"), fee_category(F.col("f.name")).alias("category")))


def dedupe_fees(orders: DataFrame) -> DataFrame:
    """One kept fee item per (order, exact name)."""
    o = with_fee_items(orders)
    return (o.select(F.col("uid").alias("order_uid"), F.explode(F.expr(KEPT_ITEMS_SQL)).alias("f"))
            .select("order_uid", F.col("f.position").alias("position"),
                    F.col("f.name").alias("name"),
                    F.col("f.amount").cast(schemas.MONEY).alias("amount")))


def fee_total_columns(orders: DataFrame) -> DataFrame:
    """Add the six category totals and ``total_fees`` to each order row.

    Items are the cleaning fee (as CLEANING) plus the kept fee items; each
    total sums non-null amounts and is 0 when there are none.
    """
    o = with_fee_items(orders)
    items = (f"concat(array(named_struct('category', 'CLEANING', 'amount', _fees.cleaningFee.grossAmount)), "
             f"transform({KEPT_ITEMS_SQL}, x -> named_struct('category', {fee_category_sql('x.name')}, "
             "'amount', x.amount)))")
    o = o.withColumn("_items", F.expr(items))
    zero = f"cast(0 as {schemas.MONEY})"

    def total(cond: str) -> Column:
        return F.expr(f"aggregate(filter(_items, x -> {cond}), {zero}, "
                      f"(acc, x) -> cast(acc + coalesce(x.amount, {zero}) as {schemas.MONEY}))")

    totals = {c.lower(): total(f"x.category = '{c}'") for c in FEE_CATEGORIES}
    totals["total_fees"] = total("true")
    return o.withColumns(totals).drop("_fees", "fee_items", "_items")


def fee_totals(orders: DataFrame) -> DataFrame:
    o = fee_total_columns(orders)
    return o.select(F.col("uid").alias("order_uid"),
                    *[F.col(c.lower()) for c in FEE_CATEGORIES], "total_fees")
