SELECT *, '2024-05-01' AS date_from, '2024-05-31' AS date_to
FROM ad_history
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
