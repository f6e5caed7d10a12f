SELECT md5(concat(billing_account_id, project_id, project_name, usage_start_date, invoice_month, sku_description,
                  sku_id, service_description, service_id, all_labels, all_system_labels, all_project_labels, all_tags,
                  location_region, project_ancestry_numbers, usage_unit, consumption_model_id)) AS legacy_pk,
       usage_start_date, count(*) AS summary_rows, sum(total_cost) AS total_cost
FROM {{daily_summary}}
GROUP BY ALL
