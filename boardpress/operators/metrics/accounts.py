"""Account relationships: identity resolution and referral attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.periods import truncate_to_period, start_of_day
from boardpress.operators.graph import find_chain_roots, connected_components
from boardpress.operators.metrics.first_orders import (
    HORIZON_DAYS,
    with_days_to_orders,
    is_converted,
    order_days,
)
from boardpress.operators.skew import (
    build_lookup_table,
    salted_lookup,
    repartition_by_size,
)
from boardpress.sources.scratch import materialize


def _find_duplicate_accounts(signups: DataFrame) -> DataFrame:
    """Return ``user_id, person_id`` for each account linked to one with a smaller id."""
    normalised_contacts = F.array(
        F.regexp_replace("phone", "[^0-9]+", ""),
        F.lower(F.trim("email")),
        F.lower(F.trim("advertising_id")),
    )
    # Exclude placeholders: empty strings and values containing only zeros and hyphens.
    contacts = (
        signups.select(
            "user_id", F.posexplode(normalised_contacts).alias("kind", "value")
        )
        .filter(F.col("value").rlike("[^0-]"))
        .select("user_id", F.concat_ws(":", "kind", "value").alias("contact"))
    )
    # Linking each account to the contact's smallest user_id connects them all with a linear number of edges.
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    edges = salted_lookup(contacts, shared_contacts, "contact", "user_id").select(
        "user_id", "first_holder"
    )
    return connected_components(edges).toDF("user_id", "person_id")


def _with_person_id(df: DataFrame, duplicate_accounts: DataFrame) -> DataFrame:
    joined = df.join(duplicate_accounts, "user_id", "left")
    return joined.withColumn("person_id", F.coalesce("person_id", "user_id"))


def link_accounts(signups: DataFrame) -> DataFrame:
    """Group accounts that share a phone, email or advertising id, directly or transitively.

    Each account gets ``person_id``, the smallest id in its group, and ``n_accounts``, the group size.
    """
    duplicate_accounts = _find_duplicate_accounts(signups)
    duplicate_counts = build_lookup_table(
        duplicate_accounts, "person_id", n_repeats=F.count("*")
    )
    return (
        _with_person_id(signups, duplicate_accounts)
        .join(duplicate_counts, "person_id", "left")
        .select(
            "user_id", "person_id", (F.zeroifnull("n_repeats") + 1).alias("n_accounts")
        )
    )


def conversion_by_person(
    signups: DataFrame,
    orders: DataFrame,
    before: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the first-order conversion rate per signup month, at account and person level.

    A person's signup time is that of their earliest account, and orders from all their accounts count.
    """
    duplicate_accounts = _find_duplicate_accounts(signups)
    person_key = F.col("person_id").alias("user_id")
    person_signups = (
        _with_person_id(signups, duplicate_accounts)
        .groupBy(person_key)
        .agg(F.min("signup_at").alias("signup_at"))
    )
    account_days = materialize(order_days(orders))
    n_account_days = account_days.count()
    person_days = (
        _with_person_id(account_days, duplicate_accounts)
        .groupBy(person_key, "order_date")
        .agg((F.bool_or("has_several") | (F.count("*") > 1)).alias("has_several"))
    )

    def compute_conversion_rates(
        entity_signups: DataFrame, daily_orders: DataFrame, entity: str
    ) -> DataFrame:
        daily_orders = repartition_by_size(daily_orders, ["user_id"], n_account_days)
        return (
            with_days_to_orders(
                entity_signups.filter(F.col("signup_at") < start_of_day(before)),
                daily_orders,
            )
            .groupBy(truncate_to_period("signup_date").alias("cohort"))
            .agg(
                F.count("*").alias(f"n_{entity}s"),
                F.avg(is_converted(horizon_days).cast("int")).alias(f"{entity}_rate"),
            )
        )

    return (
        compute_conversion_rates(signups, account_days, "account")
        .join(
            compute_conversion_rates(person_signups, person_days, "person"),
            "cohort",
            "left",
        )
        .fillna({"n_persons": 0})
        .select("cohort", "n_accounts", "n_persons", "account_rate", "person_rate")
    )


def trace_referrals(signups: DataFrame) -> DataFrame:
    """Attribute each account to the root account and channel of its referral chain.

    An account whose referrer is null or deleted is its own root. An account whose chain contains
    a cycle is flagged ``in_loop`` and has no root.
    """
    account_ids = signups.select(F.col("user_id").alias("referrer_id"))
    referrals = signups.select("user_id", "referrer_id").filter(
        F.col("referrer_id").isNotNull()
    )
    valid_referrals = materialize(
        salted_lookup(referrals, account_ids, "referrer_id", "user_id").select(
            *referrals.columns
        )
    )
    roots = signups.join(valid_referrals, "user_id", "left_anti").select(
        "user_id", F.col("user_id").alias("root_id"), F.lit(0).alias("depth"), "channel"
    )
    chains = find_chain_roots(valid_referrals.toDF("node", "parent")).toDF(
        "user_id", "root_id", "depth"
    )
    channels = signups.select(F.col("user_id").alias("root_id"), "channel")
    attributions = salted_lookup(chains, channels, "root_id", "user_id")
    referred_accounts = valid_referrals.select("user_id").join(
        attributions, "user_id", "left"
    )
    return (
        roots.unionByName(referred_accounts)
        .withColumnRenamed("channel", "root_channel")
        .withColumn("in_loop", F.col("root_id").isNull())
    )
