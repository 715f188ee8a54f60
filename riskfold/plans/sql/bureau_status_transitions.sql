WITH m AS (SELECT DISTINCT * FROM bureau_balance WHERE STATUS IS NOT NULL),
t AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions
      FROM m a JOIN m b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY 1, 2)
SELECT from_status, to_status, transitions, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM t
