-- Reported line items with the dimensions and the key of their summary row.
WITH described AS (
    SELECT *, {
        billing_account_id: billing_account_id, usage_start_date: usage_start_date,
        project_id: project.id, project_name: project.name, sku_description: sku.description, sku_id: sku.id,
        service_description: service.description, service_id: service.id,
        all_labels: coalesce(array_to_string(
            [ifnull(e.key, 'No Label Key') || ':::' || ifnull(e.value, 'No Label Value') FOR e IN labels], ', '), ''),
        all_system_labels: coalesce(array_to_string(
            [ifnull(e.key, 'No System Label Key') || ':::' || ifnull(e.value, 'No System Label Value')
             FOR e IN system_labels], ', '), ''),
        all_tags: coalesce(array_to_string(
            [ifnull(e.key, 'No Tag Key') || ':::' || ifnull(e.value, 'No Tag Value') FOR e IN tags], ', '), ''),
        all_project_labels: coalesce(array_to_string(
            [ifnull(e.key, 'No Project Label Key') || ':::' || ifnull(e.value, 'No Project Label Value')
             FOR e IN project.labels], ', '), ''),
        all_project_ancestors: coalesce(array_to_string(
            [ifnull(e.resource_name, 'No Resource Name') || ':::' || ifnull(e.display_name, 'No Display Name')
             FOR e IN project.ancestors], ', '), ''),
        location_region: location.region, project_ancestry_numbers: project.ancestry_numbers,
        transaction_type: transaction_type, usage_unit: usage.unit, usage_pricing_unit: usage.pricing_unit,
        invoice_month: invoice.month, consumption_model_id: consumption_model.id,
        consumption_model_description: consumption_model.description
    } AS dimensions
    FROM {{reported_items}}
), keys AS (
    SELECT dimensions, md5(array_to_string([ifnull(strlen(v) || ':' || v, '-1') FOR v IN texts], ':')) AS pk
    FROM (SELECT dimensions, [UNPACK(COLUMNS(* EXCLUDE dimensions)::VARCHAR)] AS texts
          FROM (SELECT DISTINCT dimensions, dimensions.* FROM described))
)
SELECT * FROM described JOIN keys USING (dimensions)
