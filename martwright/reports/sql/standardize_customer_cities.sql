-- uses: silver_customers, zip_centroids
WITH spellings AS (
    SELECT customer_state, customer_city, count(*) AS customer_rows FROM silver_customers GROUP BY ALL
), letters AS (
    SELECT spellings.*, city,
        string_split(lower(strip_accents(customer_city)), '') AS own,
        string_split(lower(strip_accents(city)), '') AS known
    FROM spellings
    LEFT JOIN (SELECT DISTINCT state, city FROM zip_centroids) ON state = customer_state AND customer_city != ''
), compared AS (
    -- levenshtein counts bytes, so each distinct letter of the two names is first given a one-byte stand-in.
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN own IF letter != ''], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN known IF letter != ''], '')) AS edits
    FROM (SELECT *, list_distinct(own || known) AS alphabet FROM letters)
)
SELECT customer_state, customer_city, customer_rows,
    first(city ORDER BY edits, city) FILTER (edits <= 2) AS standard_city,
    (min(edits) FILTER (edits <= 2))::INTEGER AS edit_distance
FROM compared
GROUP BY ALL
