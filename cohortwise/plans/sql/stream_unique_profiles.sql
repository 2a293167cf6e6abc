SELECT DISTINCT * EXCLUDE (response_id) FROM answer_columns SEMI JOIN valid USING (response_id)
