SELECT paper_id,
       coalesce(fetched.title, kept.title) AS title,
       coalesce(fetched.abstract, kept.abstract) AS abstract,
       CASE WHEN kept.title IS NULL THEN 'inserted'
            WHEN fetched.title != kept.title OR fetched.abstract != kept.abstract THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM papers_conform AS kept FULL JOIN article_extract AS fetched USING (paper_id)
