SELECT DISTINCT country, continent, country_id
FROM country_ids LEFT JOIN normalized_lookup USING (country)
