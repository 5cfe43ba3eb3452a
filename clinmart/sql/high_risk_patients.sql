-- Patients with a scaled score of 60 or more, densely ranked by score.
SELECT s.patient_id, p.patient_name, p.city, s.scaled_score,
       CAST(dense_rank() OVER (ORDER BY s.scaled_score DESC) AS INTEGER) AS score_rank
FROM scaled_risk_score s LEFT JOIN dim_patient p ON s.patient_id = p.patient_id
WHERE s.scaled_score >= 60
