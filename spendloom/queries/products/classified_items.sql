-- Usage line items of every ingest day with their six levels. Each rule row offers a label for a level of a
-- category when its pattern occurs in the SKU description; of a level's offers, the one listed first wins.
WITH products AS (
    SELECT *, service.description AS service_name, sku.description AS sku_name,
           [e.value FOR e IN system_labels IF e.key = 'compute.cloudapis.example/machine_spec'][1] AS spec
    FROM {{dated_items}}
    WHERE ingest_date >= DATE '2024-08-01' AND NOT contains(sku.description, 'Commitment')
), categorized AS (
    SELECT products.*,
           nullif(regexp_extract(sku_name, 'Anthropic|OpenAI|Mistral|AI21|Cohere'), '') AS vendor,
           CASE service_name
               WHEN 'Marketplace' THEN if(vendor IS NULL, 'Marketplace', 'AI')
               WHEN 'Compute Engine' THEN coalesce(
                   if(regexp_matches(sku_name, 'GPU|TPU') OR lower(spec[:2]) IN ('a2', 'a3', 'g2'), 'AI', NULL),
                   if(regexp_matches(sku_name, '(?i:disk)|PD|Snapshot|Local SSD'), 'Block Storage', NULL),
                   if(regexp_matches(sku_name, 'Egress|Ingress|Network|Load Balanc|IP Address|Data Transfer'),
                      'Networking', NULL),
                   if(spec IS NOT NULL OR regexp_matches(sku_name, 'Compute|Vmimage|Instance|Sole Tenancy|Reservation'),
                      'Compute', 'Others'))
               ELSE coalesce(if(service_name = 'Cloud SQL' AND contains(sku_name, 'Network'), 'Networking', NULL),
                             listed.category, if(contains(sku_name, 'Data Transfer'), 'Networking', 'Others'))
           END AS csp_product_lvl2
    FROM products LEFT JOIN {{service_categories}} listed ON listed.service_description = service_name
), rules (category, level, offers) AS (VALUES
    ('AI', 4, ['A100 GPU=Nvidia Tesla A100', 'H100 GPU=Nvidia H100', 'L4 GPU=Nvidia L4', 'T4 GPU=Nvidia Tesla T4',
               'P4 GPU=Nvidia Tesla P4', 'V100 GPU=Nvidia Tesla V100', 'K80 GPU=Nvidia Tesla K80',
               'Nvidia - Other=Nvidia', 'TPU v5e', 'TPU v5p', 'TPU v4', 'TPU - Other=TPU']),
    ('AI', 5, ['Text=(?i)text', 'Images=(?i)image', 'Video=(?i)video', 'Audio=(?i)audio']),
    ('AI', 6, ['Input=(?i)input', 'Output=(?i)output', 'Pipeline=(?i)pipeline|training']),
    ('AI', 7, ['Prediction=(?i)predict', 'Provisioned Throughput=(?i)provisioned through', 'Caching=(?i)cach',
               'Training=(?i)train', 'Tuning=(?i)tun']),
    ('Storage', 4, ['Storage', 'Data Transfer=Egress|Data Transfer', 'Class A Operations=(?i)class a',
                    'Class B Operations=(?i)class b', 'Operations=Ops|Request']),
    ('Storage', 5, ['Hot=Standard|Regional', 'Warm=Nearline', 'Cold=Coldline|Archive']),
    ('Storage', 6, ['Standard', 'Nearline', 'Coldline', 'Archive']),
    ('Block Storage', 3, ['Snapshots=(?i)snapshot', 'SSD-based storage=SSD', 'Standard Storage=']),
    ('Block Storage', 4, ['Balanced=Balanced PD|Hyperdisk Balanced', 'Extreme=(?i)extreme',
                          'Standard=(?i:standard)|PD Capacity', 'Local SSD=(?i)ssd', 'High-performance=Hyperdisk']),
    ('Block Storage', 5, ['Capacity', 'Throughput', 'IOPS', 'High-performance=Hyperdisk']),
    ('Networking', 3, ['Interconnect', 'Data Transfer=Egress|Ingress|Data Transfer',
                       'Load Balancing=Load Balancing|Load Balance', 'VPN', 'NAT']),
    ('Networking', 4, ['Egress=Transfer Out', 'Ingress=Transfer In', 'Inter-Region=Inter Region']),
    ('Databases', 4, ['PostgreSQL', 'MySQL', 'SQL Server', 'Redis=(?i)redis', 'Memcached=(?i)memcached']),
    ('Serverless', 4, ['Pod=(?i)pod', 'Cluster=(?i)cluster']),
    ('Serverless', 5, ['Pod=(?i)cpu', 'Cluster=(?i)memory'])
), offered AS (
    SELECT csp_product_lvl2, sku_name, map(list(level), list(
        [split_part(offer, '=', 1) FOR offer IN offers IF regexp_matches(sku_name, split_part(offer, '=', -1))][1]
    )) AS by_sku
    FROM (SELECT DISTINCT csp_product_lvl2, sku_name FROM categorized) JOIN rules ON category = csp_product_lvl2
    GROUP BY ALL
), machines AS (
    SELECT *, csp_product_lvl2 = 'AI' AS is_ai, csp_product_lvl2 = 'Compute' AS is_compute,
           is_compute OR is_ai AND spec IS NOT NULL AS by_machine, string_split(spec, '-') AS parts,
           CASE lower(parts[1][-1]) WHEN 'd' THEN 'AMD' WHEN 'x' THEN 'Arm' WHEN 'a' THEN 'Arm'
                ELSE if(spec IS NULL, NULL, 'Intel') END AS processor
    FROM categorized LEFT JOIN offered USING (csp_product_lvl2, sku_name)
)
SELECT sku.id AS id, ingest_date, usage_start_date, cost, csp_product_lvl2,
       CASE WHEN is_ai THEN coalesce(vendor, replace(service_name, 'Compute Engine', 'GPU Compute'))
            WHEN NOT is_compute THEN coalesce(by_sku[3], service_name)
            WHEN spec IS NOT NULL OR contains(sku_name, 'N2') OR starts_with(sku_name, 'Custom')
                THEN coalesce(MAP {'c': 'CPU Optimized', 'm': 'Memory Optimized'}[lower(spec[1])], 'General Purpose')
       END AS csp_product_lvl3,
       coalesce(CASE WHEN is_compute THEN processor
                     WHEN is_ai AND service_name IN ('Compute Engine', 'Vertex AI', 'Gemini API')
                         THEN coalesce(by_sku[4], processor, [model FOR model IN
                             ['Gemini 2.5 Flash', 'Gemini 2.5 Pro', 'Gemini 2.0 Flash']
                             IF contains(sku_name, model)][1])
                     WHEN is_ai THEN if(contains(sku_name, 'Anthropic'), regexp_extract(sku_name, 'Claude [^ ]+'), '')
                     WHEN service_name IN ('Cloud Bigtable', 'Cloud Spanner', 'Firestore', 'Datastore')
                         THEN coalesce(by_sku[4], replace(service_name, 'Cloud ', ''))
                     ELSE by_sku[4] END, '') AS csp_product_lvl4,
       coalesce(by_sku[5], if(by_machine, if(parts[1] = 'custom', 'n1', parts[1]), '')) AS csp_product_lvl5,
       coalesce(by_sku[6], if(by_machine, if(parts[1] = 'custom', 'custom', parts[2]), '')) AS csp_product_lvl6,
       coalesce(by_sku[7], spec) AS csp_product_lvl7
FROM machines
