-- Each point with every current place that covers it, however many shapes the place has.
SELECT DISTINCT * EXCLUDE (source_psgc_code) FROM ${covering_shapes}
