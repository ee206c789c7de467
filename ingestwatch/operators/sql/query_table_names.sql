SELECT DISTINCT query_name, regexp_replace(query_name, '[^A-Za-z0-9]', '_', 'g') || '_nytaxi' AS table_name
FROM query_progress WHERE query_name IS NOT NULL
