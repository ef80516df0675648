-- One row per token of the papers $1. Field 0 is the title.
SELECT paper_id, field, generate_subscripts(found, 1) AS seq, unnest(found) AS token
FROM (SELECT paper_id, unnest([0, 1]) AS field,
             regexp_extract_all(unnest([title, abstract]), '[\p{L}\p{N}_]+') AS found
      FROM $1)
