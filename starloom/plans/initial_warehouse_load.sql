-- uses: core_fact
SELECT * FROM core_fact
