SELECT rules.rule_id, count(matches.id) AS matched, count(*) FILTER (winners.rule_id = rules.rule_id) AS won,
       count(*) FILTER (winners.model != matches.model) AS overruled,
       min(winners.rule_id) FILTER (winners.model != matches.model) AS first_rival
FROM model_mappings AS rules
LEFT JOIN matches ON matches.rule_id = rules.rule_id
LEFT JOIN winners ON winners.id = matches.id
GROUP BY rules.rule_id
