WITH legal AS (
    SELECT variable AS feature, value::INT AS category, target FROM answers
    WHERE kind IN ('binary', 'ordinal') AND is_legal AND target IN (0, 1)
),
categories AS (SELECT feature, category, count(*) AS in_category FROM legal GROUP BY ALL),
classes AS (SELECT feature, target, count(*) AS in_class FROM legal GROUP BY ALL),
totals AS (SELECT feature, count(*) AS total FROM legal GROUP BY ALL),
cells AS (SELECT feature, category, target, count(*) AS size FROM legal GROUP BY ALL)
SELECT feature, category, target, coalesce(size, 0) AS observed,
       in_category * in_class / total AS expected, expected < 5 AS small_expected,
       100 * observed / in_category AS row_percent
FROM categories JOIN classes USING (feature) JOIN totals USING (feature)
LEFT JOIN cells USING (feature, category, target)
