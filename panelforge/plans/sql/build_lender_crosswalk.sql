-- Published lender crosswalk: rows with an id, ids trimmed and padded, LEI upper-cased.
SELECT activity_year,
       CASE WHEN NULLIF(trim(respondent_id), '') IS NULL THEN NULL
            WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id)
            ELSE lpad(trim(respondent_id), 10, '0') END AS respondent_id,
       agency_code, NULLIF(upper(trim(lei)), '') AS lei, rssd_id, parent_rssd, top_holder_rssd,
       trim(respondent_name) AS respondent_name, assets
FROM lender_crosswalk
WHERE NULLIF(trim(lei), '') IS NOT NULL OR NULLIF(trim(respondent_id), '') IS NOT NULL
