-- uses: typed_staging
SELECT * FROM typed_staging
