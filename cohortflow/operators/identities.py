"""People behind several ids: ids that share payment accounts, directly or over others, belong to one payer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.sinks.storage import materialize


def account_uses(app_events: DataFrame, web_events: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Each ``unified_id`` above 0 with each of its payment accounts, once; the account is null for an id's other rows."""
    installs = web_events.withColumn("payment_account_id", F.when(F.col("event") == S.INSTALL_EVENT, F.col("item_id")))
    account = F.when(F.col("payment_account_id") > 0, F.col("payment_account_id")).alias("account")
    app, web, billing = (t.where("unified_id > 0").select("unified_id", account) for t in (app_events, installs, subscription_events))
    return app.union(web).union(billing).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``high`` > ``low`` between ids: every linked id but the smallest of its group, as ``high``, with that smallest one as ``low``.

    A pass ties the larger neighbours of each id to the smallest id next to it, and then the
    smaller ones, until nothing changes. A chain of n links takes about log n passes. Neighbours are never
    paired with each other, so the rows don't outgrow the links. The smallest ones are written
    before they are joined, which lets Spark split the join where one id has very many neighbours.
    """
    links, before = materialize(links.distinct(), "links"), None
    while (now := links.agg(F.count("low"), F.sum(F.col("low").cast("decimal(38,0)"))).first()) != before:
        both = links.union(links.select("low", "high")).toDF("id", "next")
        least = materialize(both.groupBy("id").agg(F.least(F.min("next"), F.col("id")).alias("least")), "least")
        larger = materialize(both.join(least, "id").where("next > id").select(F.col("next").alias("id"), F.col("least").alias("next")).distinct(), "larger")
        least = materialize(larger.groupBy("id").agg(F.min("next").alias("least")), "least")
        smaller = larger.join(least, "id").where("next > least").select("next", "least")
        links, before = materialize(smaller.union(least).distinct().toDF("high", "low"), "links"), now
    return links


def payers(uses: DataFrame) -> DataFrame:
    """``unified_id``, ``payer_id`` (the smallest id of its payer) and ``identities`` (how many ids that payer has).

    ``uses`` has one row per id and account, as ``account_uses`` gives them. All ids of an
    account are linked to its smallest one only.
    """
    uses = materialize(uses, "account_uses")
    first = materialize(uses.where("account is not null").groupBy("account").agg(F.min("unified_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1"), "accounts")
    groups = smallest_reachable(uses.join(first, "account").where("unified_id > low").select(F.col("unified_id").alias("high"), "low"))
    sizes = groups.groupBy("low").agg((F.count(F.lit(1)) + 1).alias("identities"))
    linked = groups.join(sizes, "low").select(F.col("high").alias("unified_id"), F.col("low").alias("payer_id"), "identities").union(sizes.select("low", "low", "identities"))
    payer = F.coalesce("payer_id", "unified_id").alias("payer_id")
    return uses.select("unified_id").distinct().join(linked, "unified_id", "left").select("unified_id", payer, F.coalesce("identities", F.lit(1)).cast("bigint").alias("identities"))
