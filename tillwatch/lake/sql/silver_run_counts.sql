-- uses: judged_bronze, kept_bronze
SELECT count(*) AS bronze_count, count(reason) AS quarantined_count,
    count(*) - count(reason) AS valid_count,
    count(*) - count(reason) - (SELECT count(*) FROM kept_bronze) AS duplicates_removed,
    (SELECT count(*) FROM kept_bronze) AS silver_count
FROM judged_bronze
