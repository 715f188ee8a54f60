WITH c AS (SELECT DISTINCT * FROM cv_predictions),
g AS (SELECT DISTINCT model, run, fold FROM c),
s AS (SELECT model, run, fold, prediction, TARGET FROM c JOIN application_train USING (SK_ID_CURR) WHERE prediction IS NOT NULL),
n AS (SELECT model, run, fold, count(*) AS rows, sum(TARGET)::BIGINT AS positives FROM s GROUP BY 1, 2, 3),
a AS (SELECT p.model, p.run, p.fold, avg(CASE WHEN p.prediction > q.prediction THEN 1 WHEN p.prediction = q.prediction THEN 0.5 ELSE 0 END) AS auc
      FROM s p JOIN s q ON p.model = q.model AND p.run = q.run AND p.fold = q.fold AND p.TARGET = 1 AND q.TARGET = 0 GROUP BY 1, 2, 3)
SELECT model, run, fold, coalesce(rows, 0) AS rows, coalesce(positives, 0) AS positives, auc
FROM g LEFT JOIN n USING (model, run, fold) LEFT JOIN a USING (model, run, fold)
