-- Fact rows and mean treatment cost per risk band.
SELECT risk_category, count(*) AS patient_count, CASE WHEN bool_or(isnan(treatment_cost)) THEN 'NaN'::DOUBLE ELSE CAST(CAST(sum(CASE WHEN NOT isnan(treatment_cost) THEN CAST(CAST(treatment_cost AS VARCHAR) AS DECIMAL(38, 18)) END) AS VARCHAR) AS DOUBLE) / count(treatment_cost) END AS avg_treatment_cost
FROM (SELECT *, CASE WHEN risk_score < 30 THEN 'Low Risk' WHEN risk_score < 60 THEN 'Medium Risk'
                     ELSE 'High Risk' END AS risk_category
      FROM fact_patient_health_metrics) f
GROUP BY risk_category
