-- uses: publish_unloaded
SELECT * FROM publish_unloaded
