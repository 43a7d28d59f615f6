monthname(period_begin) AS period_begin_in_months, monthname(period_end) AS period_end_in_months
