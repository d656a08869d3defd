FROM news WHERE partition_date IS NOT NULL
