SELECT split_name, response_id,
       count(*) FILTER (side = 'train') OVER same_vector AS training_copies,
       count(*) FILTER (side = 'train' AND diabetes_binary = 1) OVER same_vector
           AS training_positives,
       training_copies > 0 AS seen_in_training
FROM members WINDOW same_vector AS (PARTITION BY split_name, vector)
QUALIFY side = 'test'
