SELECT as_of, job_type, gkgrecordid, record_time, scope
FROM articles JOIN windows USING (row_id) JOIN runs USING (as_of, scope)
