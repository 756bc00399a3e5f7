WITH placed AS (
    SELECT cells_per_degree, category, reported_budget,
           floor(longitude * cells_per_degree)::INT AS cell_x, floor(latitude * cells_per_degree)::INT AS cell_y
    FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM ${current_contracts})
    WHERE latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127
)
SELECT cells_per_degree, cell_x, cell_y, count(*) AS contracts,
       sum(reported_budget)::DECIMAL(28, 2) AS reported_budget,
       first(category ORDER BY votes DESC, category) AS top_category
FROM (SELECT *, count(category) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, category) AS votes FROM placed)
GROUP BY cells_per_degree, cell_x, cell_y
