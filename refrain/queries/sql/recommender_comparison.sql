WITH space_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
white_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
space_scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM space_counts AS given JOIN space_counts AS other USING (word)
    WHERE given.user_name = 'ossimel_tarkuvin' AND other.user_name <> given.user_name
    GROUP BY other.user_name
),
white_scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM white_counts AS given JOIN white_counts AS other USING (word)
    WHERE given.user_name = 'ossimel_tarkuvin' AND other.user_name <> given.user_name
    GROUP BY other.user_name
)
SELECT user_name, coalesce(s.score, 0) AS space_score, coalesce(w.score, 0) AS whitespace_score
FROM space_scores AS s FULL JOIN white_scores AS w USING (user_name)
WHERE s.score IS DISTINCT FROM w.score
