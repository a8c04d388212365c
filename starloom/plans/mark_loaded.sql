-- uses: timed_core_fact
SELECT CASE WHEN entered_at < TIMESTAMP '2016-07-01 00:00:00' THEN TIMESTAMP '2016-06-30 23:59:59'
            ELSE TIMESTAMP '2016-07-01 23:59:59' END AS loaded_at,
       CAST(count(*) AS BIGINT) AS num_rows, true AS all_loaded
FROM timed_core_fact WHERE entered_at < TIMESTAMP '2016-07-02 00:00:00'
GROUP BY 1
