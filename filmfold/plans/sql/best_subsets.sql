-- Per proposal and mode, the best-supported subset as large as the longest supported prefix.
-- uses: subset_support
WITH supports AS (
    SELECT *, unnest(['chars', 'words']) AS mode, unnest([chars_support, words_support]) AS support
    FROM subset_support JOIN token_subsets USING (request_id, mask)
),
contenders AS (
    SELECT * FROM supports
    QUALIFY size = max(if(chosen[-1] = size AND support > 0, size, 1))
                       OVER (PARTITION BY request_id, mode)
)
SELECT request_id, mode, size, mask, phrase, support
FROM contenders
QUALIFY row_number() OVER (PARTITION BY request_id, mode ORDER BY support DESC, chosen) = 1
