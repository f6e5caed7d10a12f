WITH known (stem, label) AS (VALUES
    ('compute.instance.IdleResource', 'GCE Idle VM'),
    ('compute.disk.IdleResource', 'GCE Idle Disk'),
    ('compute.address.IdleResource', 'GCE Idle IPs'),
    ('compute.instance.MachineType', 'GCE Right Sizing'),
    ('compute.image.IdleResource', 'GCE VM Idle Image'),
    ('compute.IdleResource', 'GCE Idle VM Reservations'),
    ('compute.RightSizeResource', 'GCE Underutilized VM Reservations'),
    ('compute.commitment.UsageCommitment', 'GCE CUDs'),
    ('compute.instanceGroupManager.MachineType', 'GCE MIG Machine Type'),
    ('bigquery.capacityCommitments.', 'BQ Slots'),
    ('bigquery.table.PartitionCluster', 'BQ Partitioning Clustering'),
    ('storage.bucket.SoftDelete', 'GCS Bucket Soft Delete'),
    ('storage.bucket.AnywhereCache', 'GCS Anywhere Cache'),
    ('run.service.Cost', 'Cloud Run CPU Allocation'),
    ('run.service.Identity', 'Cloud Run Service Security'),
    ('run.service.Security', 'Cloud Run Service Security'),
    ('cloudsql.instance.Idle', 'CloudSQL Idle Instance'),
    ('cloudsql.instance.Overprovisioned', 'CloudSQL Instance Overprovision'),
    ('cloudsql.instance.Security', 'CloudSQL Service Security'),
    ('cloudsql.instance.Performance', 'CloudSQL Instance Performance'),
    ('cloudsql.instance.Underprovisioned', 'CloudSQL Instance Underprovision'),
    ('cloudsql.instance.Reliability', 'CloudSQL Instance Reliability'),
    ('cloudsql.instance.OutOfDisk', 'CloudSQL Instance Disk'),
    ('container.Diagnosis', 'GKE Idle Cluster'),
    ('iam.policy.', 'IAM Policy'),
    ('resourcemanager.projectUtilization.', 'Unused Projects'),
    ('resourcemanager.serviceLimit.', 'Service Quota Limits'),
    ('cloudfunctions.Performance', 'Cloud Functions Instances'),
    ('cloud.security.General', 'Advisory Notifications'),
    ('cloud.RecentChange', 'Cloud Configuration Changes'),
    ('cloud.deprecation.General', 'Cloud Service Interruptions')
)
SELECT recommender, coalesce(label, 'Other') AS recommendation_type, count(*) AS row_count
FROM recommendations_export LEFT JOIN known ON recommender = 'provider.' || stem || 'Recommender'
GROUP BY ALL
