WITH {trips},
files AS (
  SELECT file_name, min(file_modified) AS file_modified, list(line ORDER BY line_number) AS content,
         count(*) FILTER (WHERE loaded) AS n
  FROM lines GROUP BY file_name),
listed AS (
  SELECT file_name, count(*) AS loads
  FROM (SELECT DISTINCT record_id, unnest(files) AS file_name FROM ingest_attempts) GROUP BY file_name),
contents AS (
  SELECT first(file_name ORDER BY file_modified, file_name) AS file_name, count(*) AS files,
         sum(loads)::BIGINT AS loads, max(n) AS rows
  FROM files LEFT JOIN listed USING (file_name) GROUP BY content)
SELECT file_name, files, loads, rows, rows * (loads - 1) AS surplus_rows
FROM contents WHERE loads > 1 AND rows > 0
