WITH counted AS (SELECT bmi, count(*) AS respondents FROM valid GROUP BY bmi)
SELECT 'lowest' AS tail_name, row_number() OVER (ORDER BY bmi)::INT AS tail_rank, *
FROM counted QUALIFY tail_rank <= 10
UNION ALL
SELECT 'highest', row_number() OVER (ORDER BY bmi DESC)::INT AS tail_rank, *
FROM counted QUALIFY tail_rank <= 10
