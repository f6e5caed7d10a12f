"""Six-level SKU classification, from product category (level 2) down to workload (level 7).

A *product* is a combination of service, SKU description and machine spec. Cost rows are first reduced to
distinct products, so pattern matching runs once per product regardless of the number of line items.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.config import Provider
from spendloom.functions.dates import usage_month
from spendloom.functions.entries import SYSTEM_LABELS
from spendloom.functions.money import subtotals, totals
from spendloom.functions.text import (
    extract_or_null,
    label_by_pattern,
    case_when,
    label_by_value,
)
from spendloom.operators import taxonomy_rules as rules

LEVELS = {level: f"csp_product_lvl{level}" for level in range(2, 8)}
CATEGORY = LEVELS[2]
TAXONOMY_SCHEMA = ", ".join(f"{name} string" for name in ("id", *LEVELS.values()))
FIRST_INGESTED = "first_ingest_date"
ARRIVAL_SCHEMA = f"{TAXONOMY_SCHEMA}, {FIRST_INGESTED} date"

# Commitment fees are prepayments, not usage of a product.
COMMITMENT_SKU_WORD = "Commitment"

_PRODUCT_KEY = ("service_description", "sku_description", "machine_spec")


def service_category(service: Column) -> Column:
    """Look up the category by service name alone, returning null if there is no match."""
    return label_by_value(service, rules.SERVICE_CATEGORIES)


@cache
def _category() -> Column:
    service, sku, spec = map(F.col, _PRODUCT_KEY)
    is_vm_usage = (service == rules.COMPUTE_SERVICE) & spec.isNotNull()
    return F.coalesce(
        F.when(is_vm_usage & spec.rlike(rules.ACCELERATED_SPECS), "AI"),
        case_when(
            (service == name, label_by_pattern(sku, patterns))
            for name, patterns in rules.MIXED_SERVICES.items()
        ),
        F.when(is_vm_usage, "Compute"),
        service_category(service),
        label_by_pattern(sku, rules.UNLISTED_SERVICE_SKUS, "Others"),
    )


def _levels_by_category() -> dict[str, dict[int, Column]]:
    """Return each category's overrides of the default level expressions."""
    service, sku, spec = map(F.col, _PRODUCT_KEY)

    def label_by_sku(patterns: dict[str, str], default: Column | str = "") -> Column:
        return label_by_pattern(sku, patterns, default)

    def when_spec_present(value: Column) -> Column:
        return F.when(spec.isNotNull(), value).otherwise("")

    raw_family, raw_shape = (F.get(F.split(spec, "-"), index) for index in (0, 1))
    is_custom = raw_family == "custom"
    family = F.when(is_custom, "n1").otherwise(raw_family)
    shape = F.when(is_custom, "custom").otherwise(raw_shape)
    processor = label_by_pattern(raw_family, rules.PROCESSORS_BY_FAMILY)

    provider_model = label_by_sku(
        rules.ACCELERATORS, F.coalesce(processor, label_by_sku(rules.PROVIDER_MODELS))
    )
    resold_model = case_when(
        (
            (sku.contains(vendor), F.regexp_extract(sku, pattern, 1))
            for vendor, pattern in rules.RESOLD_MODELS.items()
        ),
        "",
    )
    return {
        "Compute": {
            3: label_by_pattern(
                spec,
                rules.MACHINE_CLASSES,
                label_by_pattern(sku, rules.MACHINE_CLASSES_BY_SKU),
            ),
            4: when_spec_present(processor),
            5: family,
            6: shape,
        },
        "AI": {
            3: F.coalesce(
                extract_or_null(sku, f"({rules.MODEL_VENDORS})"),
                F.when(service == rules.COMPUTE_SERVICE, "GPU Compute"),
                service,
            ),
            4: F.when(
                service.isin(*rules.PROVIDER_AI_SERVICES), provider_model
            ).otherwise(resold_model),
            5: label_by_sku(rules.AI_MODALITIES, when_spec_present(family)),
            6: label_by_sku(rules.AI_STAGES, when_spec_present(shape)),
            7: label_by_sku(rules.AI_WORKLOADS, spec),
        },
        "Storage": {
            4: label_by_sku(rules.STORAGE_CHARGES),
            5: label_by_sku(rules.STORAGE_TEMPERATURES),
            6: label_by_sku(rules.STORAGE_CLASSES),
        },
        "Block Storage": {
            3: label_by_sku(rules.DISK_MEDIA),
            4: label_by_sku(rules.DISK_TIERS),
            5: label_by_sku(rules.DISK_CHARGES),
        },
        "Networking": {
            3: label_by_sku(rules.NETWORK_FUNCTIONS, service),
            4: label_by_sku(rules.TRAFFIC_DIRECTIONS),
        },
        "Databases": {
            4: label_by_sku(
                rules.DATABASE_ENGINES,
                label_by_value(service, rules.DATABASE_ENGINES_BY_SERVICE, ""),
            )
        },
        "Serverless": {
            4: label_by_sku(rules.SERVERLESS_UNITS),
            5: label_by_sku(rules.SERVERLESS_RESOURCES),
        },
    }


@cache
def _deeper_levels() -> dict[str, Column]:
    defaults = {
        3: F.col("service_description"),
        4: "",
        5: "",
        6: "",
        7: F.col("machine_spec"),
    }
    category_overrides = _levels_by_category()
    return {
        LEVELS[level]: case_when(
            (
                (F.col(CATEGORY) == name, overrides[level])
                for name, overrides in category_overrides.items()
                if level in overrides
            ),
            default,
        )
        for level, default in defaults.items()
    }


def classify_products(products_df: DataFrame) -> DataFrame:
    """Add the six taxonomy level columns, derived from service, SKU description and machine spec."""
    return products_df.withColumn(CATEGORY, _category()).withColumns(_deeper_levels())


def product_usage(costs_df: DataFrame, provider: Provider) -> DataFrame:
    """Filter out commitment fees and rows with a null SKU description, and add ``machine_spec``."""
    usage_df = costs_df.where(~F.col("sku_description").contains(COMMITMENT_SKU_WORD))
    return usage_df.withColumn(
        "machine_spec", SYSTEM_LABELS.raw_value(provider.machine_label("machine_spec"))
    )


def product_taxonomy(costs_df: DataFrame, provider: Provider) -> DataFrame:
    """Build the product dimension, mapping each SKU id to its taxonomy levels.

    A SKU billed on several machine types has several rows, so joining costs on SKU alone would
    duplicate them. Use `monthly_product_spend` to classify costs directly.
    """
    products_df = (
        product_usage(costs_df, provider)
        .select(F.col("sku_id").alias("id"), *_PRODUCT_KEY)
        .distinct()
    )
    return classify_products(products_df).select("id", *LEVELS.values()).distinct()


def product_arrivals(costs_df: DataFrame, provider: Provider) -> DataFrame:
    """Return the `product_taxonomy` rows with their first ingest date. Requires an ``ingest_date`` column."""
    grouped_usage = product_usage(costs_df, provider).groupBy(
        F.col("sku_id").alias("id"), *_PRODUCT_KEY
    )
    return get_earliest_arrivals(
        classify_products(grouped_usage.agg(F.min("ingest_date").alias(FIRST_INGESTED)))
    )


def get_earliest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Deduplicate `product_arrivals` rows, keeping the earliest per product. Null dates sort first."""
    earliest_date = F.min(F.struct(FIRST_INGESTED))[FIRST_INGESTED]
    return arrivals_df.groupBy("id", *LEVELS.values()).agg(
        earliest_date.alias(FIRST_INGESTED)
    )


def _aggregate_spend(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("line_items").alias("line_items"), *totals("total_cost")
    )


def monthly_product_spend(costs_df: DataFrame, provider: Provider) -> DataFrame:
    """Return the line item count and cost per month and classified product."""
    grouped_usage = product_usage(costs_df, provider).groupBy(
        usage_month(), *_PRODUCT_KEY
    )
    return classify_products(
        grouped_usage.agg(
            F.sum("line_items").alias("line_items"), *subtotals("total_cost")
        )
    )


def category_spend(product_spend_df: DataFrame) -> DataFrame:
    """Roll up `monthly_product_spend` by month and category."""
    return _aggregate_spend(product_spend_df, "usage_month", CATEGORY)


def spend_by_levels(
    product_spend_df: DataFrame, categories: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Filter `monthly_product_spend` to ``categories`` and roll it up to the given ``levels``."""
    # Spark would push a category-only predicate below the aggregation and classify every line
    # item. Making the predicate depend on an aggregate prevents the pushdown.
    matching_item_count = F.when(F.col(CATEGORY).isin(*categories), F.col("line_items"))
    return _aggregate_spend(
        product_spend_df.where(matching_item_count.isNotNull()),
        *[LEVELS[level] for level in levels],
    )


def service_spend(costs_df: DataFrame) -> DataFrame:
    """Sum cost per service and add the category derived from the service name."""
    service = F.col("service_description")
    return costs_df.groupBy(service).agg(
        service_category(service).alias("category"), *totals("total_cost")
    )
