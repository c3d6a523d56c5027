WITH delivered AS (
    SELECT line_id, f[1] AS user_name, f[2] AS text
    FROM (SELECT line_id, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
    WHERE len(f) >= 2
),
together AS (
    SELECT user_name, text FROM tweets UNION ALL SELECT user_name, text FROM delivered
),
old_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
new_counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM together)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
old_scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM old_counts AS given JOIN old_counts AS other USING (word)
    WHERE given.user_name = 'brenuvi_kaldomir' AND other.user_name <> given.user_name
    GROUP BY other.user_name
),
new_scores AS (
    SELECT other.user_name, sum(least(given.n, other.n))::BIGINT AS score
    FROM new_counts AS given JOIN new_counts AS other USING (word)
    WHERE given.user_name = 'brenuvi_kaldomir' AND other.user_name <> given.user_name
    GROUP BY other.user_name
),
old_list AS (
    SELECT row_number() OVER (ORDER BY score DESC, user_name)::INTEGER AS place, user_name, score
    FROM old_scores
    QUALIFY place <= 10
),
new_list AS (
    SELECT row_number() OVER (ORDER BY score DESC, user_name)::INTEGER AS place, user_name, score
    FROM new_scores
    QUALIFY place <= 10
)
SELECT
    user_name,
    old_list.place AS old_place,
    old_list.score AS old_score,
    new_list.place AS new_place,
    new_list.score AS new_score,
    CASE
        WHEN old_list.place IS NULL THEN 'entered'
        WHEN new_list.place IS NULL THEN 'left'
        ELSE 'stayed'
    END AS movement
FROM old_list FULL JOIN new_list USING (user_name)
