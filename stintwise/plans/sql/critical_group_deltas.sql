WITH scored AS (
    SELECT *, race || '|' || race_year AS event_key, (run_name, race, race_year) AS part
    FROM $usable_scores
), events AS (
    SELECT run_name, event_key, count(*) AS n, avg(share_beaten) AS auc
    FROM $ranked_rows
    GROUP BY ALL
), critical AS (
    SELECT DISTINCT policy_id, challenger, incumbent, unnest(critical_groups) AS event_key
    FROM challenger_policies
)
SELECT policy_id, critical.event_key, coalesce(c.n, 0) AS n_challenger,
    coalesce(i.n, 0) AS n_incumbent, c.auc AS challenger_auc, i.auc AS incumbent_auc,
    c.auc - i.auc AS auc_delta
FROM critical
LEFT JOIN events c ON c.run_name = challenger AND c.event_key = critical.event_key
LEFT JOIN events i ON i.run_name = incumbent AND i.event_key = critical.event_key
WHERE critical.event_key IS NOT NULL
