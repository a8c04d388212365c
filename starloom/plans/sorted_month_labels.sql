SELECT DISTINCT strftime(DATE '2013-01-01' + CAST(i AS INTEGER), '%Y%m') AS month_year FROM range(4000) t(i)
