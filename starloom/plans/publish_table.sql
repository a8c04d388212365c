-- uses: store_dimension
SELECT * FROM store_dimension
