WITH contents AS (
    SELECT file_path, encode(body) AS content FROM contract_pages
    UNION ALL SELECT file_path, encode(body) FROM flood_pages
    UNION ALL SELECT file_path, file_bytes FROM (FROM extract_files UNION ALL FROM release_files)
    WHERE NOT regexp_matches(file_path, '(^|/)(~\$|\.)[^/]*$')
      AND source_kind || lower(regexp_extract(file_path, '\.[^.]*$')) IN (
          'places.xlsx', 'places.xls', 'population.json', 'boundaries.geojson', 'boundaries.json', 'overrides.csv')
), landed AS (
    SELECT DISTINCT ON (file_path) file_path, octet_length(content) AS actual_bytes, sha256(content) AS actual_sha256
    FROM contents ORDER BY file_path, actual_sha256
), latest AS (
    SELECT DISTINCT ON (folder) * FROM stored_manifests ORDER BY folder, completed_at DESC, manifest_id DESC
), listed AS (
    SELECT DISTINCT ON (entry.file_path)
           entry.file_path AS file_path, entry.size_bytes AS expected_bytes, lower(entry.sha256) AS expected_sha256
    FROM (SELECT *, unnest(files) AS entry, generate_subscripts(files, 1) AS place FROM latest)
    WHERE entry.file_path IS NOT NULL
    ORDER BY entry.file_path, completed_at DESC, manifest_id DESC, place DESC
)
SELECT coalesce(listed.file_path, landed.file_path) AS file_path,
       CASE WHEN landed.file_path IS NULL THEN 'MISSING'
            WHEN listed.file_path IS NULL THEN 'NEW' ELSE 'CHANGED' END AS status,
       expected_bytes, actual_bytes, expected_sha256, actual_sha256
FROM listed FULL JOIN landed ON listed.file_path = landed.file_path
WHERE expected_sha256 IS NULL OR expected_sha256 IS DISTINCT FROM actual_sha256 OR expected_bytes <> actual_bytes
