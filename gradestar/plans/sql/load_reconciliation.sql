SELECT
    (SELECT count(*) FROM rating_sheet) AS input_rows,
    (SELECT count(*) FROM rejected_reports WHERE reason = 'blank_row') AS blank_rows,
    (SELECT count(*) FROM rejected_reports WHERE reason = 'missing_country') AS nameless_rows,
    (SELECT count(*) FROM rejected_reports WHERE reason IN ('missing_date', 'invalid_date')) AS undated_rows,
    (SELECT count(*) FROM clean_reports) AS kept_rows,
    (SELECT count(*) FROM long_ratings) AS scored_cells,
    51 * (SELECT count(*) FROM clean_reports) - (SELECT count(*) FROM long_ratings) AS unscored_cells,
    (SELECT count(*) FROM ratings_fact) AS fact_rows,
    (SELECT count(*) FROM dashboard_view) AS view_rows,
    (SELECT count(*) FROM dashboard_view WHERE continent IS NULL) AS view_rows_without_continent
