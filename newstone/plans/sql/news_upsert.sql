SELECT gkgrecordid, v2tone, loaded_at, count(*) OVER same_id AS n_versions,
       CASE WHEN count(line_id) OVER same_id = count(*) OVER same_id THEN 'inserted'
            WHEN line_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM records
WHERE record_time IS NOT NULL
WINDOW same_id AS (PARTITION BY gkgrecordid)
QUALIFY row_number() OVER (
    same_id ORDER BY loaded_at DESC, line_id DESC NULLS LAST, v2tone DESC NULLS LAST
) = 1
