year(period_begin)::VARCHAR AS period_begin_in_years, year(period_end)::VARCHAR AS period_end_in_years,
{{month_names}}
