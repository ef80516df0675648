-- The fetch log $1 with the first element $2 of each body, and why a body has none.
-- A body counts as well-formed if it ends by closing the element that it begins with.
SELECT record_id, fetched_at, body, element,
       CASE WHEN coalesce(regexp_full_match(body, '\s*'), true) THEN 'empty'
            WHEN root = '' OR NOT regexp_matches(body, '<(/' || root || '|' || root || '/)>\s*$')
                THEN 'malformed'
            WHEN element = '' THEN 'no_record'
       END AS fault
FROM (SELECT *,
             regexp_extract(body, '<(\w[\w-]*)', 1) AS root,
             regexp_extract(body, '(?s)<$2>.*?</$2>') AS element
      FROM $1)
