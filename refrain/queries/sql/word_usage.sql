WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
)
SELECT
    word,
    sum(n)::BIGINT AS n,
    count(*) AS n_users,
    first(user_name ORDER BY counts.n DESC, user_name) AS top_user,
    max(n) AS top_user_n
FROM counts
GROUP BY word
