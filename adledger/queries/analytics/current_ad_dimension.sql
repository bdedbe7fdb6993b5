-- uses: current_ads
SELECT * FROM current_ads
