WITH sized AS (
    SELECT *, true_negatives + false_positives + false_negatives + true_positives AS n,
           threshold / (1 - threshold) AS false_alarm_cost
    FROM score_thresholds
)
SELECT experiment_id, threshold, false_alarm_cost,
       (true_positives - false_positives * false_alarm_cost) / n AS net_benefit,
       (true_positives + false_negatives - (false_positives + true_negatives) * false_alarm_cost)
           / n AS net_benefit_flagging_all,
       net_benefit - greatest(net_benefit_flagging_all, 0) AS advantage
FROM sized
