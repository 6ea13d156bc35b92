SELECT file_name, line_no, CAST(len(l_name) AS INTEGER) AS n_names, CAST(len(l_cat) AS INTEGER) AS n_categories,
       CAST(len(l_desc) AS INTEGER) AS n_descriptions, CAST(len(l_price) AS INTEGER) AS n_prices,
       CAST(len(l_qty) AS INTEGER) AS n_quantities, CAST(len(l_date) AS INTEGER) AS n_dates, CAST(n AS INTEGER) AS kept
FROM kept
WHERE NOT (len(l_name) = len(l_cat) AND len(l_name) = len(l_desc) AND len(l_name) = len(l_price)
           AND len(l_name) = len(l_qty) AND len(l_name) = len(l_date))
