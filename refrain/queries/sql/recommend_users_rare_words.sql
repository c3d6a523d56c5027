WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
weights AS (
    SELECT word, ln((SELECT count(DISTINCT user_name) FROM counts) / count(*)) AS weight FROM counts GROUP BY word
),
scores AS (
    SELECT other.user_name, sum(weight * least(given.n, other.n)) AS weighted_score
    FROM counts AS given JOIN counts AS other USING (word) JOIN weights USING (word)
    WHERE given.user_name = 'ossimel_tarkuvin' AND other.user_name <> given.user_name
    GROUP BY other.user_name
)
SELECT
    row_number() OVER (ORDER BY round(weighted_score, 6) DESC, user_name)::INTEGER AS place,
    user_name,
    weighted_score
FROM scores
WHERE weighted_score > 0
QUALIFY place <= 10
