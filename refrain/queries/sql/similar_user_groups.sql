WITH RECURSIVE counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
sizes AS (
    SELECT user_name, sum(n)::BIGINT AS size FROM counts GROUP BY user_name
),
scores AS (
    SELECT a.user_name AS user_a, b.user_name AS user_b, sum(least(a.n, b.n))::BIGINT AS score
    FROM counts AS a JOIN counts AS b ON a.word = b.word AND a.user_name < b.user_name
    GROUP BY a.user_name, b.user_name
),
links AS (
    SELECT user_a, user_b, score, score / (a.size + b.size - score) AS similarity
    FROM scores JOIN sizes AS a ON a.user_name = user_a JOIN sizes AS b ON b.user_name = user_b
    WHERE score >= 10 AND 10 * score >= 7 * (a.size + b.size - score)
),
neighbours AS (
    SELECT user_a, user_b FROM links UNION ALL SELECT user_b, user_a FROM links
),
connected (user_name, member) AS (
    SELECT DISTINCT user_name, user_name FROM tweets WHERE user_name IS NOT NULL
    UNION
    SELECT user_name, user_b FROM connected JOIN neighbours ON member = user_a
)
SELECT user_name, min(member) AS group_name, count(*) AS group_size FROM connected GROUP BY user_name
