WITH buckets AS (
    SELECT if(distance <= 500, least(floor(distance / 50) + 1, 10), 11)::INT AS bucket, count(*) AS count_anomalies,
           avg(distance) AS mean_distance, avg(absolute_percent_from_threshold) AS mean_ratio
    FROM (SELECT *, absolute_distance_from_threshold AS distance FROM {{anomaly_metrics}})
    WHERE anomaly_direction = 'Above' AND usage_start_date BETWEEN DATE '2025-09-25' AND DATE '2025-10-24'
    GROUP BY 1
)
SELECT format('{:02d}', bucket) AS bucket_order,
       CASE bucket WHEN 11 THEN 'Over $500' WHEN 10 THEN '$450-500'
                   ELSE format('${}-{}', 50 * bucket - 50, 50 * bucket - 1) END AS distance_bucket,
       count_anomalies, (sum(count_anomalies) OVER (ORDER BY bucket DESC))::BIGINT AS cumulative_anomalies,
       format('${:.2f}', mean_distance) AS avg_distance, format('{:.2f}%', 100 * mean_ratio) AS avg_percent
FROM buckets
