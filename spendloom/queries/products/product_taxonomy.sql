SELECT DISTINCT id, COLUMNS('^csp_product_lvl') FROM {{classified_items}}
