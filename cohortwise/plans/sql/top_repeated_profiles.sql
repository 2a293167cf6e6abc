WITH patterns AS (
    SELECT min(response_id) AS first_response_id, count(*) AS copies, * EXCLUDE (response_id)
    FROM answer_columns GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY copies DESC, first_response_id)::INT AS repeat_rank, *
FROM patterns WHERE copies > 1 QUALIFY repeat_rank <= 10
