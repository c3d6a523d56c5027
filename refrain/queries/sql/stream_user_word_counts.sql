WITH delivered AS (
    SELECT line_id, f[1] AS user_name, f[2] AS text
    FROM (SELECT line_id, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
    WHERE len(f) >= 2
)
SELECT user_name, word, count(*) AS n
FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM delivered)
WHERE user_name IS NOT NULL
GROUP BY user_name, word
