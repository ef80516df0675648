-- Every link response with its gene and papers, and the reason why it is unusable, if any.
SELECT record_id, fetched_at,
       regexp_extract(element, '<IdList>\s*<Id>([^<]*)', 1) AS gene_id,
       regexp_extract_all(
           regexp_extract(element, '(?s)<LinkSetDb>.*?</LinkSetDb>'),
           '<Id>([^<]+)', 1) AS paper_ids,
       coalesce(fault, CASE WHEN gene_id = '' THEN 'no_id' END) AS reason
FROM {{checked_replies link_records LinkSet}}
