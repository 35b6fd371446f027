"""Demand per SKU, from the line items that deals carry as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import MONEY, to_decimal, to_integer
from ledgerline.functions.json_text import is_object, leaf_text, variant_array
from ledgerline.operators.metrics import conditional_sum, money_product
from ledgerline.plans import sales
from ledgerline.sources.sinks import materialize_table
from ledgerline.sources.tables import new_workspace

_ITEM = "struct<sku:string,quantity:string,price:string>"


def line_items(deals: DataFrame, *carry: str) -> DataFrame:
    """One row per JSON object in ``line_items_json``: ``carry``, ``sku, quantity, price``.

    Anything else in the array, and text that is no array, gives no rows.
    """
    text = F.col("line_items_json")
    elements = F.arrays_zip(F.from_json(text, "array<string>").alias("text"),
                            F.transform(variant_array(F.try_parse_json(text)), is_object).alias("is_item"))
    items = (deals.select(*carry, F.explode(elements).alias("element")).where("element.is_item")
             .select(*carry, F.from_json("element.text", _ITEM).alias("texts"),
                     F.try_parse_json("element.text").alias("item")))
    sku, quantity, price = (leaf_text(F.col("texts"), F.col("item"), name) for name in ("sku", "quantity", "price"))
    return items.select(*carry, sku.alias("sku"), to_integer(quantity).alias("quantity"), to_decimal(price).alias("price"))


def item_value(quantity: Column, price: Column) -> Column:
    """Quantity times unit price to nine places; 0 when either is NULL."""
    usual = quantity.try_cast("decimal(10,0)") * price.try_cast("decimal(27,9)")
    return F.coalesce(usual.cast(MONEY), money_product(price, quantity.cast(MONEY)), F.lit(0).cast(MONEY))


def sku_demand_mart(enriched: DataFrame) -> DataFrame:
    """Per SKU: deals, items, and quantity and value on open and on won deals.

    ``enriched`` carries ``line_items_json``.  Items are summed per deal
    first, which makes the count of distinct deals a plain count.
    """
    quantity, value = F.coalesce("quantity", F.lit(0)), item_value(F.col("quantity"), F.col("price"))
    by_deal = line_items(enriched, "deal_id", "open_closed_status", "deal_status").groupBy(
        "sku", "deal_id", "open_closed_status", "deal_status").agg(
        F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"),
        F.sum(quantity).alias("quantity"), F.sum(value).alias("value"))
    none = F.lit(0).cast("long")
    return by_deal.groupBy("sku").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("items").alias("items"), F.sum("unpriced").alias("unpriced_items"),
        conditional_sum(sales.is_open(), F.col("quantity"), none).alias("open_quantity"),
        conditional_sum(sales.is_open(), F.col("value")).cast(MONEY).alias("open_value"),
        conditional_sum(sales.is_won(), F.col("quantity"), none).alias("won_quantity"),
        conditional_sum(sales.is_won(), F.col("value")).cast(MONEY).alias("won_value"))


def sku_demand_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the SKU demand mart."""
    enriched = sales.enriched_deals(sales.staged_deals_job(spark, source_dir), sales.REPORT_DATE, ("line_items_json",))
    return materialize_table(sku_demand_mart(enriched), f"{new_workspace(spark, 'sku_demand_mart')}/sku_demand_mart")
