-- Distinct cleaned locations: codes and countries trimmed, countries lower-cased, well-formedness flagged.
SELECT DISTINCT
    trim(zip_code) AS zip_code,
    lower(trim(country_code)) AS country_code,
    regexp_full_match(trim(zip_code), '[0-9]{5}-[0-9]{3}') AS well_formed
FROM locations
