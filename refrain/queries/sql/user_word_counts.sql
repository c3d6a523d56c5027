SELECT user_name, word, count(*) AS n
FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
WHERE user_name IS NOT NULL
GROUP BY user_name, word
