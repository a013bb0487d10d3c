"""Pricing subscriber-months against tariffs.

Plan: merged usage (one shuffle by user and month) -> left join subscribers on
user_id -> left join tariffs on plan name -> arithmetic. The tariff table holds
one row per tariff and does not grow with the data, so its scan is estimated
far below the broadcast threshold and the planner ships it to every task; the
subscriber table grows with the data, so its join strategy is left to the
planner's size estimate and adaptive execution rather than forced.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.billing import overage, round_half_even
from tariffscope.functions.numeric import coerce_numeric
from tariffscope.operators.usage import usage_by_user_month
from tariffscope.sources.tables import UsageTables

TARIFF_COLUMNS = {
    "minutes_included": "bigint",
    "messages_included": "bigint",
    "mb_per_month_included": "bigint",
    "usd_monthly_pay": "double",
    "usd_per_minute": "double",
    "usd_per_message": "double",
    "usd_per_gb": "double",
}
USAGE_COLUMNS = ["total_minutes", "messages_sent", "data_volume_mb"]
FEATURE_COLUMNS = (["user_id", "month", "plan", "city"] + USAGE_COLUMNS + list(TARIFF_COLUMNS)
                   + ["excess_minutes", "excess_messages", "excess_data_gb", "monthly_revenue"])


def attach_users(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Left join adding ``plan`` and ``city``; usage of unknown subscribers stays with NULLs."""
    return usage.join(users.select("user_id", "plan", "city"), "user_id", "left")


def tariff_terms(plans: DataFrame) -> DataFrame:
    """The tariff table projected to its name and the seven typed terms; a term that isn't
    a number is NULL, which bills as 0."""
    return plans.select(F.col("plan_name"),
                        *[coerce_numeric(c, None).try_cast(t).alias(c) for c, t in TARIFF_COLUMNS.items()])


def attach_plans(df: DataFrame, plans: DataFrame, plan_col: str = "plan") -> DataFrame:
    """Left join tariff terms where ``plan`` equals ``plan_name`` exactly (case and
    spaces matter); unmatched rows get NULL terms."""
    terms = tariff_terms(plans)
    return df.join(terms, df[plan_col] == terms["plan_name"], "left").drop(terms["plan_name"])


def charges(fee_factor: float = 1.0, gb_factor: float = 1.0) -> dict[str, Column]:
    """The four parts of a bill, from its usage beyond the allowances and the tariff's prices.

    The factors raise or lower the base fee and the data price."""
    return {"fee": F.col("usd_monthly_pay") * fee_factor,
            "minutes": F.col("excess_minutes") * F.col("usd_per_minute"),
            "messages": F.col("excess_messages") * F.col("usd_per_message"),
            "data": F.col("excess_data_gb") * (F.col("usd_per_gb") * gb_factor)}


def calculate_revenue(df: DataFrame, digits: int | None = 2) -> DataFrame:
    """Add the three excess columns and ``monthly_revenue``.

    Usage and tariff inputs that are missing count as 0, so a subscriber-month
    without a tariff bills 0 and all its usage shows as excess. Data overage is
    billed in fractional gigabytes (MB / 1024). Revenue is rounded half to even
    to ``digits`` places, or left unrounded when ``digits`` is None.
    """
    filled = df.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
           for c in ("total_minutes", "data_volume_mb")},
        "messages_sent": F.coalesce(F.col("messages_sent").cast("bigint"), F.lit(0).cast("bigint")),
        **{c: F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)) for c, t in TARIFF_COLUMNS.items()},
    })
    priced = filled.withColumns({
        "excess_minutes": overage("total_minutes", "minutes_included"),
        "excess_messages": overage("messages_sent", "messages_included"),
        "excess_data_gb": overage("data_volume_mb", "mb_per_month_included", 1024),
    })
    revenue = reduce(add, charges().values())
    if digits is not None:
        revenue = round_half_even(revenue, digits)
    return priced.withColumn("monthly_revenue", revenue)


def user_month_plans(tables: UsageTables, rounding: str = "none",
                     month_key: str = "year_month", count_mode: str = "auto") -> DataFrame:
    """Merged usage with plan, city and tariff terms (NULL where nothing matches)."""
    usage = usage_by_user_month(tables.calls, tables.messages, tables.internet,
                                rounding, month_key, count_mode)
    usage = usage.withColumn("total_minutes", F.col("total_minutes").cast("double"))
    joined = attach_plans(attach_users(usage, tables.users), tables.plans)
    return joined.select("user_id", "month", "plan", "city", *USAGE_COLUMNS, *TARIFF_COLUMNS)


def bill_user_months(tables: UsageTables, rounding: str = "none", month_key: str = "year_month",
                     digits: int | None = 2, count_mode: str = "auto") -> DataFrame:
    """The billed subscriber-month table (``FEATURE_COLUMNS``).

    One row per (user_id, month) with any call, message or session; every
    record counts, re-sent copies included. Tariff terms are 0 where no tariff
    matches, which bills such months at 0.
    """
    return calculate_revenue(user_month_plans(tables, rounding, month_key, count_mode),
                             digits).select(*FEATURE_COLUMNS)
