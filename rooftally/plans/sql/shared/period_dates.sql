CASE WHEN regexp_full_match(COLUMNS('^period_(begin|end)$'), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d.*)?')
     THEN try_cast(left(COLUMNS('^period_(begin|end)$'), 10) AS DATE) END
