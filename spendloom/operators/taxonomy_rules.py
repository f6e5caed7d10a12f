"""Classification rules for the product taxonomy.

Each lookup table maps a label to its match rule: a list of exact service names, or a regular expression
searched for in the SKU description or machine spec. Rules are evaluated in order and the first match wins;
an empty pattern matches everything.
"""

COMPUTE_SERVICE = "Compute Engine"

MODEL_VENDORS = "Anthropic|OpenAI|Mistral|AI21|Cohere"

# Categories determined by service name alone.
SERVICE_CATEGORIES = {
    "AI": (
        "AI Platform",
        "Vertex AI",
        "AutoML",
        "Speech-to-Text",
        "Text-to-Speech",
        "Natural Language API",
        "Translation API",
        "Dialogflow API",
        "Gemini API",
    ),
    "Serverless": (
        "Kubernetes Engine",
        "Cloud Functions",
        "Cloud Run",
        "App Engine",
        "Firebase Hosting",
        "Firebase App Hosting",
    ),
    "Storage": ("Cloud Storage", "Filestore", "Cloud Filestore"),
    "Databases": (
        "Cloud SQL",
        "Cloud Bigtable",
        "Cloud Spanner",
        "AlloyDB",
        "Cloud Memorystore",
        "Firestore",
        "Datastore",
        "Bigtable",
    ),
    "Security": (
        "Cloud Key Management Service (KMS)",
        "Cloud Key Management Service",
        "Security Command Center",
        "Secret Manager",
        "Cloud Armor",
        "Identity Platform",
        "Certificate Authority Service",
    ),
    "Networking": (
        "Networking",
        "Virtual Private Cloud",
        "Cloud DNS",
        "Cloud Load Balancing",
        "Cloud CDN",
        "Cloud Interconnect",
        "Cloud VPN",
        "NAT Service",
        "Network Connectivity Center",
    ),
}

# Services that span several categories, with the SKU pattern for each category.
MIXED_SERVICES = {
    "Marketplace": {"AI": MODEL_VENDORS, "Marketplace": ""},
    COMPUTE_SERVICE: {
        "AI": "GPU|TPU",
        "Block Storage": "(?i:disk)|PD|Snapshot|Local SSD",
        "Networking": "Egress|Ingress|Network|Load Balanc|IP Address|Data Transfer",
        "Compute": "Compute|Vmimage|Instance|Sole Tenancy|Reservation",
    },
    "Cloud SQL": {"Networking": "Network"},
}
UNLISTED_SERVICE_SKUS = {"Networking": "Data Transfer"}

# Virtual machines, matched by machine spec (such as n2d-standard-4), or by SKU if the spec is null.
ACCELERATED_SPECS = "(?i)^(a2|a3|g2)"
MACHINE_CLASSES = {
    "CPU Optimized": "(?i)^c",
    "Memory Optimized": "(?i)^m",
    "General Purpose": "",
}
MACHINE_CLASSES_BY_SKU = {"General Purpose": "N2|^Custom"}
PROCESSORS_BY_FAMILY = {"AMD": r"(?i)d\z", "Arm": r"(?i)[xa]\z", "Intel": ""}

# AI. First-party services are classified by accelerator or model, resold services by model.
PROVIDER_AI_SERVICES = (COMPUTE_SERVICE, "Vertex AI", "Gemini API")
ACCELERATORS = {
    "A100 GPU": "Nvidia Tesla A100",
    "H100 GPU": "Nvidia H100",
    "L4 GPU": "Nvidia L4",
    "T4 GPU": "Nvidia Tesla T4",
    "P4 GPU": "Nvidia Tesla P4",
    "V100 GPU": "Nvidia Tesla V100",
    "K80 GPU": "Nvidia Tesla K80",
    "Nvidia - Other": "Nvidia",
    "TPU v5e": "TPU v5e",
    "TPU v5p": "TPU v5p",
    "TPU v4": "TPU v4",
    "TPU - Other": "TPU",
}
PROVIDER_MODELS = {
    "Gemini 2.5 Flash": r"Gemini 2\.5 Flash",
    "Gemini 2.5 Pro": r"Gemini 2\.5 Pro",
    "Gemini 2.0 Flash": r"Gemini 2\.0 Flash",
}
RESOLD_MODELS = {"Anthropic": "(Claude [^ ]+)"}
AI_MODALITIES = {
    "Text": "(?i)text",
    "Images": "(?i)image",
    "Video": "(?i)video",
    "Audio": "(?i)audio",
}
AI_STAGES = {
    "Input": "(?i)input",
    "Output": "(?i)output",
    "Pipeline": "(?i)pipeline|training",
}
AI_WORKLOADS = {
    "Prediction": "(?i)predict",
    "Provisioned Throughput": "(?i)provisioned through",
    "Caching": "(?i)cach",
    "Training": "(?i)train",
    "Tuning": "(?i)tun",
}

# Object and file storage.
STORAGE_CHARGES = {
    "Storage": "Storage",
    "Data Transfer": "Egress|Data Transfer",
    "Class A Operations": "(?i)class a",
    "Class B Operations": "(?i)class b",
    "Operations": "Ops|Request",
}
STORAGE_TEMPERATURES = {
    "Hot": "Standard|Regional",
    "Warm": "Nearline",
    "Cold": "Coldline|Archive",
}
STORAGE_CLASSES = {
    "Standard": "Standard",
    "Nearline": "Nearline",
    "Coldline": "Coldline",
    "Archive": "Archive",
}

# Disks and snapshots.
DISK_MEDIA = {
    "Snapshots": "(?i)snapshot",
    "SSD-based storage": "SSD",
    "Standard Storage": "",
}
DISK_TIERS = {
    "Balanced": "Balanced PD|Hyperdisk Balanced",
    "Extreme": "(?i)extreme",
    "Standard": "(?i:standard)|PD Capacity",
    "Local SSD": "(?i)ssd",
    "High-performance": "Hyperdisk",
}
DISK_CHARGES = {
    "Capacity": "Capacity",
    "Throughput": "Throughput",
    "IOPS": "IOPS",
    "High-performance": "Hyperdisk",
}

# Networking.
NETWORK_FUNCTIONS = {
    "Interconnect": "Interconnect",
    "Data Transfer": "Egress|Ingress|Data Transfer",
    "Load Balancing": "Load Balancing|Load Balance",
    "VPN": "VPN",
    "NAT": "NAT",
}
TRAFFIC_DIRECTIONS = {
    "Egress": "Transfer Out",
    "Ingress": "Transfer In",
    "Inter-Region": "Inter Region",
}

# Databases, matched by SKU first and then by service.
DATABASE_ENGINES = {
    "PostgreSQL": "PostgreSQL",
    "MySQL": "MySQL",
    "SQL Server": "SQL Server",
    "Redis": "(?i)redis",
    "Memcached": "(?i)memcached",
}
DATABASE_ENGINES_BY_SERVICE = {
    "Bigtable": ("Cloud Bigtable",),
    "Spanner": ("Cloud Spanner",),
    "Firestore": ("Firestore",),
    "Datastore": ("Datastore",),
}

# Serverless.
SERVERLESS_UNITS = {"Pod": "(?i)pod", "Cluster": "(?i)cluster"}
SERVERLESS_RESOURCES = {"Pod": "(?i)cpu", "Cluster": "(?i)memory"}
