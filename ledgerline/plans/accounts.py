"""Accounts: groups of deals connected through shared companies or contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.plans.analytics import deal_company_bridge, deal_contact_bridge
from ledgerline.plans.sales import staged_deals_job
from ledgerline.sources.tables import shared_root


def account_clusters(staged: DataFrame) -> DataFrame:
    """Per deal: its account (the smallest linked deal id) and the account's size.

    Company and contact ids live in separate namespaces, so a company and a
    contact that happen to share a number do not link deals.  The three
    link columns are checkpointed once, so staging runs once for all uses.
    """
    shared_root(staged.sparkSession)
    links = staged.select("deal_id", "company_ids_json", "primary_company_id", "contact_ids_json").checkpoint()
    companies = deal_company_bridge(links).select(
        "deal_id", F.concat(F.lit("company:"), F.col("company_id")).alias("entity"))
    contacts = deal_contact_bridge(links).select(
        "deal_id", F.concat(F.lit("contact:"), F.col("contact_id")).alias("entity"))
    components = connected_components(links.select("deal_id"), companies.unionByName(contacts),
                                      node="deal_id", group="entity")
    return components.select("deal_id", F.col("component").alias("cluster_id"),
                             F.col("component_size").alias("cluster_deals"))


def account_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_clusters(staged_deals_job(spark, source_dir))
