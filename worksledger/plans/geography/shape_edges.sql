-- Every edge of every ring, the closing one included.
SELECT shape, part, ring_number, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT shape, part, ring_number, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM ${shape_rings})
