SELECT *, {{table_calendar}} FROM ({{clean_extract}})
