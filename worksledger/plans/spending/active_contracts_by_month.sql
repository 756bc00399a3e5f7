WITH periods AS (
    SELECT reported_region, start_date, coalesce(reported_budget, 0)::DOUBLE AS budget,
           coalesce(completion_date, if(status = 'On-Going', DATE '2026-06-30', NULL)) AS end_date
    FROM ${current_contracts} WHERE end_date >= start_date
), monthly AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM periods
)
SELECT reported_region, month_start, count(*) AS active_contracts,
       count(*) FILTER (start_date >= month_start) AS started_contracts,
       sum(budget * (least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1)
           / (end_date - start_date + 1)) AS spread_budget
FROM monthly GROUP BY reported_region, month_start
