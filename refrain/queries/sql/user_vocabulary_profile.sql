WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
)
SELECT
    user_name,
    n_tweets,
    coalesce(sum(n), 0)::BIGINT AS n_words,
    count(word) AS n_distinct_words,
    count(*) FILTER (n_writers = 1) AS n_own_words,
    first(word ORDER BY n DESC, word) AS top_word
FROM (SELECT user_name, count(*) AS n_tweets FROM tweets WHERE user_name IS NOT NULL GROUP BY user_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS n_writers FROM counts) USING (user_name)
GROUP BY user_name, n_tweets
