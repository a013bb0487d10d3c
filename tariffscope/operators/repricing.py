"""What subscribers would pay under other tariffs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.billing import round_half_even
from tariffscope.functions.numeric import exact_sum
from tariffscope.operators.billing import TARIFF_COLUMNS, calculate_revenue, charges, tariff_terms


def priced_under_all(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Each subscriber-month of ``usage`` once per tariff, billed by its terms.

    The tariff table has one row per tariff and doesn't grow with the data; it goes to the
    tasks as one array. Without tariffs, each month has one row with a NULL ``plan_name``.
    """
    terms = tariff_terms(plans).select(F.struct("plan_name", *TARIFF_COLUMNS).alias("t"))
    offers = terms.agg(F.collect_list("t").alias("offers")).scalar()
    return calculate_revenue(usage.select("*", F.explode_outer(offers).alias("offer")).select("*", "offer.*").drop("offer"))


def cheapest_plans(usage: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Per subscriber: the cost of all usage under the current and under the cheapest tariff.

    Months are billed one by one, with each month's rounding, then totalled. Ties go to the
    current plan, then to the first name. ``current_cost`` and ``saving`` are NULL where the
    plan names no tariff.
    """
    totals = priced_under_all(usage, plans).groupBy("user_id", "plan_name").agg(
        F.count(F.lit(1)).alias("months"), round_half_even(exact_sum("monthly_revenue")).alias("cost"))
    current = F.coalesce(F.col("plan_name") == F.col("plan"), F.lit(False))
    offers = totals.join(users.select("user_id", "plan"), "user_id", "left").groupBy("user_id", "plan").agg(
        F.max("months").alias("months_billed"), F.max(F.when(current, F.col("cost"))).alias("current_cost"),
        F.min(F.when(F.col("plan_name").isNotNull(), F.struct("cost", (~current).alias("other"), "plan_name"))).alias("best"))
    return offers.select("user_id", "plan", "months_billed", "current_cost", F.col("best.plan_name").alias("best_plan"),
                         F.col("best.cost").alias("best_cost"),
                         round_half_even(F.col("current_cost") - F.col("best.cost")).alias("saving"))


#: Factors by which scenarios change a base fee or a data price.
FACTORS = (0.8, 0.9, 1.0, 1.1, 1.2)


def tariff_scenarios(usage: DataFrame, users: DataFrame, plans: DataFrame, factors: Sequence[float] = FACTORS) -> DataFrame:
    """Revenue if one tariff's base fee and data price change, for each pair of ``factors``.

    Covers subscribers whose plan is exactly a tariff's name. ``revenue_if_stay`` keeps all on
    their plans. For ``revenue_if_switch``, each takes the tariff with the lowest total over all
    their months; ties go to their own plan, then to the first name.

    Each month is billed once per tariff, with all scenarios side by side as columns. What is
    left to compare is one row per subscriber.
    """
    scenarios = list(product(factors, factors))
    cents = lambda fee, gb: F.sum(F.rint(reduce(add, charges(fee, gb).values()) * 100).cast("long"))
    members = users.select("user_id", "plan").join(plans.select(F.col("plan_name").alias("plan")), "plan", "left_semi")
    totals = priced_under_all(usage.join(members, "user_id"), plans).groupBy("user_id", "plan", "plan_name").agg(
        cents(1.0, 1.0).alias("today"), F.array(*[cents(*s) for s in scenarios]).alias("changed"))
    offer = F.struct("plan_name", (F.col("plan_name") != F.col("plan")).alias("other"), "today", "changed")
    subscribers = totals.groupBy("user_id", "plan").agg(F.collect_list(offer).alias("offers"))

    def choice(cost, offered):
        return F.struct(cost.alias("cost"), offered["other"].alias("other"), offered["plan_name"].alias("plan_name"))

    each = subscribers.select("offers", F.explode("offers").alias("offer"))
    others = F.filter("offers", lambda o: o["plan_name"] != F.col("offer.plan_name"))
    each = each.select("offer", F.array_min(F.transform(others, lambda o: choice(o["today"], o))).alias("next_best"),
                       F.get(F.filter("offers", lambda o: ~o["other"]), F.lit(0))["today"].alias("own_cost"))
    each = each.select("*", F.posexplode("offer.changed").alias("scenario", "cost"))
    best = F.array_min(F.array_compact(F.array(choice(F.col("cost"), F.col("offer")), F.col("next_best"))))
    own = ~F.col("offer.other")
    sums = each.withColumn("best", best).groupBy(F.col("offer.plan_name").alias("changed_plan"), "scenario").agg(
        (F.sum(F.when(own, F.col("cost")).otherwise(F.col("own_cost"))) / 100).alias("revenue_if_stay"),
        (F.sum("best.cost") / 100).alias("revenue_if_switch"), F.count_if(own).alias("subscribers_now"),
        F.count_if(F.col("best.plan_name") == F.col("offer.plan_name")).alias("subscribers_then"))
    factor = lambda k: F.get(F.array(*[F.lit(float(s[k])) for s in scenarios]), F.col("scenario"))
    return sums.select("changed_plan", factor(0).alias("fee_factor"), factor(1).alias("gb_factor"),
                       "revenue_if_stay", "revenue_if_switch", "subscribers_now", "subscribers_then")
