WITH figures AS (
    SELECT *, sum(COLUMNS('^(add_|total_[^n]).*'))
                  OVER (PARTITION BY date_trunc('month', usage_start_date)) AS 'monthly_\0'
    FROM {{daily_credits}}
    WHERE usage_start_date > DATE '2025-01-01'
), cents AS (
    -- A half cent goes towards zero exactly when the cent below it is even.
    SELECT usage_start_date,
           [(100 * if(abs(x) % 0.02 = 0.005, trunc(x, 2), round(x, 2)))::BIGINT
            FOR x IN [COLUMNS(* EXCLUDE usage_start_date)]][1] AS '\0'
    FROM figures
)
SELECT usage_start_date,
       [format('$ {}{:,}.{:02d}', if(x < 0, '-', ''), abs(x) // 100, abs(x) % 100)
        FOR x IN [COLUMNS(* EXCLUDE usage_start_date)]][1] AS '\0'
FROM cents
