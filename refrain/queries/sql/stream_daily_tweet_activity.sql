WITH delivered AS (
    SELECT line_id, f[1] AS user_name, f[2] AS text
    FROM (SELECT line_id, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
    WHERE len(f) >= 2
)
SELECT
    make_timestamp(epoch_us(exported_at))::DATE AS export_day,
    count(text) AS n_tweets,
    count(*) - count(text) AS n_rejected,
    coalesce(sum(len(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+'))), 0)::BIGINT AS n_words,
    count(DISTINCT user_name) AS n_users
FROM tweet_lines LEFT JOIN delivered USING (line_id)
GROUP BY export_day
