(regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
