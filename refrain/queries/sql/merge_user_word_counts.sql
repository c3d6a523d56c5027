WITH delivered AS (
    SELECT line_id, f[1] AS user_name, f[2] AS text
    FROM (SELECT line_id, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
    WHERE len(f) >= 2
),
stored_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
added_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM delivered)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
)
SELECT user_name, word, coalesce(stored.n, 0) + coalesce(added.n, 0) AS n, coalesce(added.n, 0) AS n_added
FROM stored_counts AS stored FULL JOIN added_counts AS added USING (user_name, word)
