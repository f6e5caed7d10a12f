WITH training AS (
    SELECT *, isodow(usage_start_date) AS weekday FROM {{training_series}}
), means AS (
    SELECT project_id, weekday, avg(total_net_cost)::DOUBLE AS mean FROM training GROUP BY ALL
), spreads AS (
    SELECT project_id, 2.5758293035489 * stddev_samp(total_net_cost::DOUBLE - mean) AS reach
    FROM training JOIN means USING (project_id, weekday)
    GROUP BY project_id
    HAVING count(*) >= 2
)
SELECT d.*, mean AS expected_cost, round(mean - reach, 6) AS lower_bound, round(mean + reach, 6) AS upper_bound,
       total_net_cost::DOUBLE < lower_bound OR total_net_cost::DOUBLE > upper_bound AS is_anomaly
FROM {{project_days}} d
LEFT JOIN (FROM means JOIN spreads USING (project_id)) b
       ON b.project_id = d.project_id AND weekday = isodow(usage_start_date)
