SELECT avg(performance_score) AS avg_score, min(performance_score) AS min_score, max(performance_score) AS max_score FROM fact
