SELECT response_id, site_id,
       coalesce(string_agg(variable, ',' ORDER BY position) FILTER (value IS NULL), '')
           AS missing_columns,
       coalesce(string_agg(variable, ',' ORDER BY position) FILTER (value IS NOT NULL), '')
           AS invalid_columns,
       count(*)::INT AS fault_count
FROM responses JOIN answers USING (response_id)
WHERE NOT is_legal GROUP BY response_id, site_id
