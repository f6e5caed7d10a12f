SELECT process_id, status, records_added,
       floor((epoch_us(process_end_time) - epoch_us(process_start_time)) / 1e6)::BIGINT AS duration_seconds,
       len(list_distinct(usage_dates_processed)) AS days_touched, list_min(usage_dates_processed) AS oldest_day_touched,
       max(max_source_date) FILTER (status = 'succeeded')
           OVER (ORDER BY process_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark_before,
       coalesce(status = 'succeeded' AND max_source_date > coalesce(bookmark_before, DATE '-infinity'), false)
           AS moved_bookmark
FROM batch_log
