"""Tests for the product taxonomy rules and the recommendation parser."""

from spendloom.operators import recommendations, taxonomy
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from tests.builders import noon_utc, october, values

VM = "Compute Engine"

# (service, SKU description, machine spec) -> expected taxonomy levels 2 to 7.
PRODUCTS = {
    (VM, "N2D Core", "n2d-standard-4"): (
        "Compute",
        "General Purpose",
        "AMD",
        "n2d",
        "standard",
        "n2d-standard-4",
    ),
    (VM, "Custom Core", "custom-4-8192"): (
        "Compute",
        "CPU Optimized",
        "Intel",
        "n1",
        "custom",
        "custom-4-8192",
    ),
    (VM, "Core", "M3A"): ("Compute", "Memory Optimized", "Arm", "M3A", None, "M3A"),
    (VM, "Core", ""): ("Compute", "General Purpose", "Intel", "", None, ""),
    (VM, "Custom Instance Ram", None): (
        "Compute",
        "General Purpose",
        "",
        None,
        None,
        None,
    ),
    (VM, "Sole Tenancy Premium", None): ("Compute", None, "", None, None, None),
    (VM, "Licence", None): ("Others", VM, "", "", "", None),
    (VM, "Local SSD", "A2-highgpu-1g"): (
        "AI",
        "GPU Compute",
        "Intel",
        "A2",
        "highgpu",
        "A2-highgpu-1g",
    ),
    (VM, "Nvidia Tesla P100 GPU", None): (
        "AI",
        "GPU Compute",
        "Nvidia - Other",
        "",
        "",
        None,
    ),
    (VM, "SSD backed PD Capacity", "n2-x"): (
        "Block Storage",
        "SSD-based storage",
        "Standard",
        "Capacity",
        "",
        "n2-x",
    ),
    (VM, "Hyperdisk ML", None): (
        "Block Storage",
        "Standard Storage",
        "High-performance",
        "High-performance",
        "",
        None,
    ),
    (VM, "Data Transfer Inter Region", None): (
        "Networking",
        "Data Transfer",
        "Ingress",
        "",
        "",
        None,
    ),
    ("Vertex AI", "Gemini 2.5 Pro Context Caching Input", None): (
        ("AI", "Vertex AI", "Gemini 2.5 Pro", "Text", "Input", "Caching")
    ),
    ("Vertex AI", "Gemini 225 Pro Training", None): (
        "AI",
        "Vertex AI",
        "",
        "",
        "Pipeline",
        "Training",
    ),
    ("Marketplace", "Cohere via OpenAI Audio Output", None): (
        "AI",
        "Cohere",
        "",
        "Audio",
        "Output",
        None,
    ),
    ("Marketplace", "Data Transfer Appliance", None): (
        "Marketplace",
        "Marketplace",
        "",
        "",
        "",
        None,
    ),
    ("Cloud SQL", "Network Transfer Out", None): (
        "Networking",
        "Cloud SQL",
        "Egress",
        "",
        "",
        None,
    ),
    ("Cloud SQL", "MySQL to PostgreSQL", None): (
        "Databases",
        "Cloud SQL",
        "PostgreSQL",
        "",
        "",
        None,
    ),
    ("Cloud Spanner", "Node", None): (
        "Databases",
        "Cloud Spanner",
        "Spanner",
        "",
        "",
        None,
    ),
    ("Cloud Storage", "Regional Nearline CLASS A", None): (
        ("Storage", "Cloud Storage", "Class A Operations", "Hot", "Nearline", None)
    ),
    ("Cloud Run", "Cluster CPU", None): (
        "Serverless",
        "Cloud Run",
        "Cluster",
        "Pod",
        "",
        None,
    ),
    ("Secret Manager", "Data Transfer", None): (
        "Security",
        "Secret Manager",
        "",
        "",
        "",
        None,
    ),
    (None, "Data Transfer", None): ("Networking", "Data Transfer", "", "", "", None),
    (None, "Anything", None): ("Others", None, "", "", "", None),
}


def test_products_are_classified_on_all_levels(spark):
    products_df = spark.createDataFrame(
        list(PRODUCTS),
        "service_description string, sku_description string, machine_spec string",
    )
    assert {
        row[:3]: row[3:] for row in taxonomy.classify_products(products_df).collect()
    } == PRODUCTS


def make_recommendation_snapshots(spark, *rows):
    defaults = {
        "name": "advice",
        "ingest_date": october(2),
        "target_resources": ["a/b"],
    }
    return create_local_df(
        spark, schemas.RECOMMENDATIONS_EXPORT, [defaults | row for row in rows]
    )


def test_keeps_latest_recommendation_per_resource_list(spark):
    snapshots_df = make_recommendation_snapshots(
        spark,
        {
            "name": "older snapshot",
            "ingest_date": october(1),
            "target_resources": ["gone"],
        },
        {"name": "no targets", "target_resources": []},
        {"name": "z never refreshed"},
        {"name": "tied a", "last_refresh_time": noon_utc(october(1))},
        {"name": "tied b", "last_refresh_time": noon_utc(october(1))},
        {"name": "one order", "target_resources": ["x", "y"]},
        {"name": "other order", "target_resources": ["y", "x"]},
    )
    assert values(
        recommendations.get_current_recommendations(snapshots_df), "name"
    ) == ["one order", "other order", "tied b"]


def test_uses_latest_snapshot_per_organization(spark):
    snapshots_df = make_recommendation_snapshots(
        spark,
        {"name": "fresh", "ancestors": {"organization_id": "1"}},
        {"name": "lagging", "ingest_date": october(1)},
        {"name": "stale", "ingest_date": october(0), "target_resources": ["gone"]},
    )
    assert values(
        recommendations.get_current_per_organization(snapshots_df), "name"
    ) == ["fresh", "lagging"]


def test_text_and_targets_are_parsed(spark):
    prefix = "//run.cloudapis.example/projects"
    row = {
        "description": " Resize it.\n[Learn more] or [Learn more]",
        "recommendation_details": '{"link": "", "more": {"link": "second"}}',
        "target_resources": [
            f"{prefix}/old/{prefix}/new/disks/d",
            f"{prefix}/bare",
            f"{prefix}/new/disks/",
            None,
            "plain",
        ],
    }
    flattened_df = recommendations.flatten(
        make_recommendation_snapshots(spark, row), DEFAULT_SETTINGS.provider
    )
    assert values(
        flattened_df,
        "action",
        "link",
        "project",
        "resource_type",
        "resource_name",
        "service",
    ) == [("Resize it.", "", "new, new", "disks, projects", "d, bare", "Other")]
