-- Raw traffic with its real day, or null.
SELECT CASE WHEN data_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE END AS day, *
FROM goodsdaily
