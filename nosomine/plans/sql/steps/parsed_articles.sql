-- Every article record with its fields, and the reason why it is unusable, if any.
WITH raw AS (
    SELECT record_id, fetched_at, fault,
           regexp_extract(element, '<MedlineCitation>\s*<PMID[^>]*>([^<]*)', 1) AS paper_id,
           regexp_extract(element, '(?s)<ArticleTitle>(.*?)</ArticleTitle>', 1) AS heading,
           regexp_extract_all(
               regexp_extract(element, '(?s)<Abstract>.*?</Abstract>'),
               '(?s)<AbstractText[^>]*?(?:/>|>(.*?)</AbstractText>)', 1) AS parts
    FROM {{checked_replies article_records PubmedArticle}}
)
SELECT record_id, fetched_at, paper_id,
       {{unescaped heading}} AS title,
       list_transform(parts, lambda part: {{unescaped part}}) AS sections,
       coalesce(fault, CASE WHEN paper_id = '' THEN 'no_id' END) AS reason
FROM raw
