WITH judged AS (
    SELECT line_id,
           CASE WHEN len(f) = 1 AND f[1] IS NULL THEN 'blank'
                WHEN len(f) <> 9 THEN 'field_count'
                WHEN record_time IS NULL THEN 'bad_id'
                WHEN v2tone IS NOT NULL AND tone IS NULL THEN 'bad_tone'
                ELSE 'loaded' END AS status,
           gkgrecordid, sourcecommonname, documentidentifier, record_day AS partition_date, tone
    FROM split_lines LEFT JOIN records USING (line_id)
)
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'loaded'
