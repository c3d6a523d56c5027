WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM counts AS given JOIN counts AS other USING (word)
    WHERE given.user_name = 'ossimel_tarkuvin' AND other.user_name <> given.user_name
    GROUP BY other.user_name
),
sizes AS (
    SELECT user_name, sum(n)::BIGINT AS size FROM counts GROUP BY user_name
),
relative_scores AS (
    SELECT
        user_name,
        score,
        score / (size + (SELECT size FROM sizes WHERE user_name = 'ossimel_tarkuvin') - score) AS similarity
    FROM scores JOIN sizes USING (user_name)
)
SELECT row_number() OVER (ORDER BY similarity DESC, user_name)::INTEGER AS place, user_name, score, similarity
FROM relative_scores
QUALIFY place <= 10
