-- Every gene record with its fields, and the reason why it is unusable, if any.
WITH raw AS (
    SELECT record_id, fetched_at, fault,
           regexp_extract(element, '<Gene-track_geneid>([^<]*)', 1) AS id,
           regexp_extract_all(element, '<Org-ref_taxname>([^<]*)', 1)[1] AS species,
           array_to_string(regexp_extract_all(
               element,
               '(?s)>Nomenclature</Gene-commentary_label>\s*<Gene-commentary_properties>'
               || '.*?</Gene-commentary_properties>'), '') AS entries,
           '</Gene-commentary_label>\s*(?:<Gene-commentary_text>([^<]*))?' AS then_text
    FROM {{checked_replies gene_records Entrezgene}}
), official AS (
    SELECT *,
           regexp_extract_all(entries, '>Official Symbol' || then_text, 1)[-1] AS short_name,
           regexp_extract_all(entries, '>Official Full Name' || then_text, 1)[-1] AS long_name
    FROM raw
)
SELECT record_id, fetched_at,
       {{unescaped id}} AS gene_id,
       {{unescaped short_name}} AS symbol,
       {{unescaped long_name}} AS full_name,
       CASE WHEN species IS NULL THEN ' ' ELSE {{unescaped species}} END AS taxonomy,
       coalesce(fault, CASE WHEN id = '' THEN 'no_id' END) AS reason
FROM official
