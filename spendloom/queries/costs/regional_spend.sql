SELECT usage_month, location.region AS location_region, geo_name, geo_type,
       coalesce(sum(cost), 0) AS total_cost, sum(net_cost) AS total_net_cost
FROM {{reported_items}} LEFT JOIN geo_regions ON region_code = location.region
GROUP BY ALL
