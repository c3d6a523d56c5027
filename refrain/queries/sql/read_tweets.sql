SELECT line_id, f[1] AS user_name, f[2] AS text
FROM (SELECT line_id, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
WHERE len(f) >= 2
