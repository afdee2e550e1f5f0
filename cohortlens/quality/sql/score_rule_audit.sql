-- Scores per class and assessment.
SELECT id_assessment,
       count(*) AS total_rows,
       count(*) FILTER (score IS NULL) AS null_scores,
       count(*) FILTER (score < 0) AS negative_scores,
       count(*) FILTER (score = 0) AS zero_scores,
       count(*) FILTER (score > 0 AND score < 40) AS failing_scores,
       count(*) FILTER (score BETWEEN 40 AND 100) AS passing_scores,
       count(*) FILTER (score > 100 OR isnan(score)) AS over_range_scores,
       null_scores + negative_scores + zero_scores AS dropped_from_means,
       null_scores + negative_scores + over_range_scores AS dropped_from_difficulty
FROM submissions
GROUP BY id_assessment
