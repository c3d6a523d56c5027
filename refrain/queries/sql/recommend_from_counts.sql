WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM counts AS given JOIN counts AS other USING (word)
    WHERE given.user_name = 'ossimel_tarkuvin' AND other.user_name <> given.user_name
    GROUP BY other.user_name
)
SELECT row_number() OVER (ORDER BY score DESC, user_name)::INTEGER AS place, user_name, score
FROM scores
QUALIFY place <= 10
