WITH rings AS (
    SELECT shape, part, ring_number, count(*) FILTER (x1 <> x2 OR y1 <> y2) AS edges,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
           abs(sum((x2 - x1) * (y2 + y1))) / 2 AS area
    FROM ${shape_edges} GROUP BY shape, part, ring_number
)
SELECT source_feature_id,
       count(*) FILTER (ring_number = 1)::INT AS polygon_count,
       count(*) FILTER (ring_number > 1)::INT AS hole_count,
       count(*) FILTER (ring[1][:2] <> ring[-1][:2])::INT AS open_rings,
       coalesce(sum(edges), 0)::BIGINT AS edge_count,
       min(west) AS min_x, min(south) AS min_y, max(east) AS max_x, max(north) AS max_y,
       round(coalesce(sum(if(ring_number = 1, area, -area)), 0), 9) AS area_sq_degrees
FROM (SELECT DISTINCT source_feature_id, md5(geometry_json) AS shape FROM boundary_shapes)
LEFT JOIN (SELECT * FROM rings JOIN ${shape_rings} USING (shape, part, ring_number)) USING (shape)
GROUP BY source_feature_id
