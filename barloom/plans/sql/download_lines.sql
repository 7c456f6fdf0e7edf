-- Every line of data with the reason to reject it, if any, and one row per unusable download.
WITH checked AS (
  SELECT *, regexp_split_to_array(body, '\r?\n') AS lines,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN lines[1] IS DISTINCT FROM 'Date,High,Low,Open,Close,Volume,Adj Close'
              THEN 'header' END AS unusable
  FROM downloads
), numbered AS (
  SELECT fetch_id, symbol, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM checked
  WHERE unusable IS NULL
)
SELECT fetch_id, CAST(line_no AS INT) AS line_no, symbol, line, string_split(line, ',') AS fields,
       CASE WHEN len(fields) <> 7 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR (year(try_cast(fields[1] AS DATE)) >= 1) IS NOT TRUE THEN 'date'
            WHEN NOT list_bool_and([regexp_full_match(field, '|null|-?[0-9]+(\.[0-9]+)?')
                                    FOR field IN fields[2:]]) THEN 'number' END AS reason
FROM numbered
WHERE line_no > 1 AND line <> ''
UNION ALL
SELECT fetch_id, 0, symbol, NULL, NULL, unusable FROM checked WHERE unusable IS NOT NULL
