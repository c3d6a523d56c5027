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
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, recommended_name)::INTEGER AS place,
    recommended_name,
    score
FROM scores
QUALIFY place <= k
