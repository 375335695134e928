-- Distinct merger events per year and event code.
SELECT year(CAST(try_strptime(d_dt_trans, '%m/%d/%Y') AS DATE)) AS year, trnsfm_cd,
       count(*) AS events, count(DISTINCT id_rssd_predecessor) AS predecessors
FROM (SELECT DISTINCT * FROM mergers) GROUP BY 1, 2
