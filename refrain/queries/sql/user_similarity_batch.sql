WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
scores AS (
    SELECT request_id, sum(least(given.n, other.n))::BIGINT AS score, count(*) AS n_shared_words
    FROM score_requests
    JOIN counts AS given USING (user_name)
    JOIN counts AS other ON other.word = given.word AND other.user_name = other_name
    GROUP BY request_id
)
SELECT request_id, coalesce(score, 0) AS score, coalesce(n_shared_words, 0) AS n_shared_words
FROM score_requests LEFT JOIN scores USING (request_id)
