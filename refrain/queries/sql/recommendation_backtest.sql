WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
scores AS (
    SELECT request_id, k, other.user_name AS recommended_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM recommend_requests
    JOIN counts AS given USING (user_name)
    JOIN counts AS other ON other.word = given.word AND other.user_name <> given.user_name
    GROUP BY request_id, k, other.user_name
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, recommended_name) AS place FROM scores
),
pieces AS (
    SELECT f[1] AS user_name, unnest(string_split(f[2], ' ')) AS piece
    FROM (SELECT string_split(raw_line, chr(9)) AS f FROM tweet_lines)
),
mentions AS (
    SELECT DISTINCT request_id, named AS recommended_name, true AS mentioned
    FROM recommend_requests
    JOIN pieces USING (user_name)
    JOIN (SELECT DISTINCT user_name AS named FROM tweets) ON piece = '@' || named
    WHERE named NOT IN ('', user_name)
)
SELECT
    request_id,
    count(*) FILTER (place <= asked.k) AS n_recommended,
    count(*) FILTER (mentioned) AS n_mentioned,
    count(*) FILTER (mentioned AND place <= asked.k) AS n_hits,
    min(place) FILTER (mentioned) AS best_place
FROM recommend_requests AS asked
LEFT JOIN (SELECT * FROM places FULL JOIN mentions USING (request_id, recommended_name)) USING (request_id)
WHERE user_name IS NOT NULL AND asked.k >= 0
GROUP BY request_id
