"""Subscriber-months billed at nothing because their plan names no tariff."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.operators.billing import TARIFF_COLUMNS, calculate_revenue, tariff_terms


def plain_name(plan: Column | str) -> Column:
    """A plan name without surrounding spaces, tabs and line breaks, A-Z in lower case."""
    return F.translate(F.btrim(plan, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def unbilled_months(usage: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Each subscriber-month of ``usage`` whose plan isn't exactly a tariff's name, and why.

    ``reason`` is the first that holds: the subscriber is unknown, has no plan, has a plan that
    differs from a tariff's name in case or surrounding white space only, or has one without a
    tariff. For misspelt plans, ``missed_revenue`` is the bill under the tariff that was meant
    (of several, the first by name).
    """
    terms = tariff_terms(plans)
    known = users.select("user_id", "plan", F.lit(True).alias("known"))
    months = usage.join(known, "user_id", "left").join(terms, F.col("plan") == F.col("plan_name"), "left_anti")
    meant = terms.groupBy(plain_name("plan_name").alias("plain")).agg(F.min(F.struct("plan_name", *TARIFF_COLUMNS)).alias("tariff"))
    reason = (F.when(F.col("known").isNull(), "unknown subscriber")
              .when(F.coalesce(plain_name("plan"), F.lit("")) == "", "no plan")
              .when(F.col("tariff").isNotNull(), "misspelt plan").otherwise("no tariff"))
    found = months.join(meant, plain_name("plan") == F.col("plain"), "left").withColumn("reason", reason)
    misspelt = F.col("reason") == "misspelt plan"
    return calculate_revenue(found.select("*", "tariff.*")).select(
        "user_id", "month", "plan", "reason", F.when(misspelt, F.col("plan_name")).alias("matched_plan"),
        F.when(misspelt, F.col("monthly_revenue")).alias("missed_revenue"))
