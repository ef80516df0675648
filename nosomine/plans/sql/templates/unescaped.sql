-- The XML text $1 with its character entities decoded.
coalesce(array_to_string(list_transform(
    regexp_extract_all($1, '&[^;]+;|[^&]+'),
    lambda piece: CASE
        WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INTEGER)
        WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
        WHEN piece = '&lt;' THEN '<'
        WHEN piece = '&gt;' THEN '>'
        WHEN piece = '&amp;' THEN '&'
        WHEN piece = '&quot;' THEN '"'
        WHEN piece = '&apos;' THEN ''''
        ELSE piece
    END), ''), '')
