WITH planned AS (
    SELECT run_id, started_at, if(run_mode = 'sample', 1, (source_total - 1) // page_size + 1) AS pages_expected
    FROM landing_batches
    WHERE source_kind = 'flood' AND source_total > 0 AND page_size > 0 AND run_id IN (SELECT run_id FROM flood_pages)
)
SELECT run_id, pages_expected, count(landed_at) AS pages_landed,
       (min(page_number) FILTER (landed_at IS NULL))::INT AS first_missing_page,
       if(first_missing_page IS NULL, max(landed_at), NULL) AS completed_at,
       CASE WHEN completed_at IS NULL THEN 'INCOMPLETE'
            WHEN epoch_us(completed_at) - epoch_us(started_at) <= 3600e6 THEN 'COMPLETE' ELSE 'LATE' END AS batch_state
FROM (SELECT *, unnest(generate_series(1, pages_expected)) AS page_number FROM planned)
LEFT JOIN flood_pages USING (run_id, page_number)
GROUP BY run_id, pages_expected, started_at
