SELECT *, 100 * n_matches / nullif(n_candidates, 0) AS precision_pct
FROM ({{yield_at 10}} UNION ALL {{yield_at 25}} UNION ALL {{yield_at 50}} UNION ALL {{yield_at 100}}
      UNION ALL {{yield_at 200}} UNION ALL {{yield_at 500}} UNION ALL {{yield_at 1000}})
