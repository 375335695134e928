-- Distinct relationships and merger events in one table with decoded dates.
SELECT 'relationship' AS kind, id_rssd_parent AS parent, id_rssd_offspring AS child, ctrl_ind,
       CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AS start, CAST(try_strptime(dt_end, '%Y%m%d') AS DATE) AS "end",
       CAST(NULL AS INTEGER) AS code
FROM (SELECT DISTINCT * FROM ownership_links)
UNION ALL
SELECT 'event', id_rssd_successor, id_rssd_predecessor, CAST(NULL AS INTEGER),
       CAST(try_strptime(d_dt_trans, '%m/%d/%Y') AS DATE), CAST(try_strptime(d_dt_trans, '%m/%d/%Y') AS DATE), trnsfm_cd
FROM (SELECT DISTINCT * FROM mergers)
