-- uses: judged_bronze
SELECT * EXCLUDE (instant) FROM judged_bronze WHERE reason IS NOT NULL
