"""Queries for the product dimension and spend by taxonomy level."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.operators import line_items, taxonomy
from spendloom.plans import rebuild
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot


def _load_product_spend(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    costs = line_items.flatten(Snapshot(spark, folder, settings).items())
    return taxonomy.monthly_product_spend(costs, settings.provider)


def product_taxonomy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and return the taxonomy table, which classifies every billed SKU on six levels."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    rebuild.rebuild_taxonomy(warehouse, snapshot.checked_export())
    return warehouse.product_taxonomy.read()


def service_category_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cost per service, with a category derived from the service name."""
    return taxonomy.service_spend(
        line_items.flatten(Snapshot(spark, folder, settings).items())
    )


def product_category_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly usage cost per product category."""
    return taxonomy.category_spend(_load_product_spend(spark, folder, settings))


def compute_spend_by_machine(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return virtual machine cost by machine class, processor, family, shape and type."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["Compute"], [3, 4, 5, 6, 7]
    )


def ai_spend_by_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return AI cost by vendor or service, and by accelerator or model."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["AI"], [3, 4]
    )


def ai_spend_by_workload(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return AI cost by modality, direction (input or output) and workload type."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["AI"], [5, 6, 7]
    )


def storage_spend_by_class(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return object and file storage cost by service, charge type, access tier and storage class."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["Storage"], [3, 4, 5, 6]
    )


def block_storage_spend_by_class(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return disk and snapshot cost by storage medium, performance tier and charge type."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["Block Storage"], [3, 4, 5]
    )


def network_spend_by_function(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return network cost across all services by function and traffic direction."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings), ["Networking"], [3, 4]
    )


def managed_service_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return database cost by engine, and serverless cost by pod or cluster charge."""
    return taxonomy.spend_by_levels(
        _load_product_spend(spark, folder, settings),
        ["Databases", "Serverless"],
        [2, 3, 4, 5],
    )
