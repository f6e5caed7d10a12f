SELECT service, state, impact_category, impact_currency_code, count(*) AS recommendations,
       coalesce(sum(impact_cost_unit), 0)::BIGINT AS impact_units
FROM {{latest_recommendations}}
GROUP BY ALL
