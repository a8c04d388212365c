-- uses: scd2_open_versions, scd2_expire_staged
SELECT product_id, product_type, valid_from, valid_until, status, 'insert' AS action FROM scd2_open_versions
UNION ALL
SELECT product_id, product_type, valid_from, valid_until, status, 'replace' FROM scd2_expire_staged
