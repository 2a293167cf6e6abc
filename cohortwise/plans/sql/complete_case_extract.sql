SELECT min(response_id) AS response_id, bmi, age, high_bp, diabetes_binary,
       'unique_profile_v1' AS dataset_variant
FROM responses
WHERE bmi IS NOT NULL AND age IS NOT NULL AND high_bp IS NOT NULL AND diabetes_binary IN (0, 1)
GROUP BY vector, bmi, age, high_bp, diabetes_binary
