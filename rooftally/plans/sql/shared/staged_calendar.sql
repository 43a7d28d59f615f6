year(period_begin)::INT AS period_begin_in_years, year(period_end)::INT AS period_end_in_years,
{{month_names}}
