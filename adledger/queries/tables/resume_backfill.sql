-- uses: latest_versions
SELECT * FROM latest_versions
