SELECT mention, count(*) FILTER (filtered) AS n_filtered,
       count(*) FILTER (NOT filtered) AS n_unfiltered
FROM (SELECT mention, true AS filtered FROM paper_mentions
      UNION ALL
      SELECT mention, false FROM {{mentions_in cleaned_tokens}})
GROUP BY mention
HAVING n_filtered != n_unfiltered
