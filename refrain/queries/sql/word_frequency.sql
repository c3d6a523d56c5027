WITH counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
)
SELECT coalesce(sum(n), 0)::BIGINT AS n FROM counts WHERE user_name = 'ossimel_tarkuvin' AND word = 'na'
