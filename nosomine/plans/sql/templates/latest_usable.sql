-- The latest usable record of $1 for each value of $2.
SELECT * FROM $1
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY $2 ORDER BY fetched_at DESC, record_id DESC) = 1
