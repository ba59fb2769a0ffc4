-- The mean truncated rating of all distinct records.
-- uses: distinct_records
SELECT count(*) AS n_records, coalesce(avg(trunc(avg_rating)), 0) AS mean_whole_rating
FROM distinct_records
