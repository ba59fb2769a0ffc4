-- Every non-empty subset of the tokens of each title that has at most twelve.
-- uses: proposals
SELECT
    request_id, mask,
    [i FOR i IN range(1, len(tokens) + 1) IF (mask >> (len(tokens) - i)) & 1 = 1] AS chosen,
    tokens
FROM (SELECT *, unnest(range(1, 1 << len(tokens))) AS mask FROM proposals WHERE len(tokens) <= 12)
