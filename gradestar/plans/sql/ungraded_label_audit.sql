SELECT metric_code, label, label IN ('C', 'LC', 'PC', 'NC', 'HE', 'SE', 'ME', 'LE') AS other_family,
    count(*) AS cells, count(DISTINCT country) AS countries, min(row_ord) AS first_row_ord
FROM labelled_cells
WHERE score_numeric IS NULL
GROUP BY metric_code, label
