WITH RECURSIVE counts AS (
    SELECT user_name, word, count(*) AS n
    FROM (SELECT user_name, unnest(string_split(text, ' ')) AS word FROM tweets)
    WHERE user_name IS NOT NULL
    GROUP BY user_name, word
),
lists AS (
    SELECT given.user_name AS asker, other.user_name
    FROM counts AS given JOIN counts AS other ON other.word = given.word AND other.user_name <> given.user_name
    GROUP BY given.user_name, other.user_name
    QUALIFY row_number() OVER (
        PARTITION BY given.user_name ORDER BY sum(least(given.n, other.n)) DESC, other.user_name
    ) <= 10
),
nearest (user_name, hops) USING KEY (user_name) AS (
    SELECT DISTINCT user_name, 0 FROM tweets WHERE user_name = 'ossimel_tarkuvin'
    UNION ALL
    SELECT DISTINCT lists.user_name, hops + 1
    FROM nearest JOIN lists ON asker = nearest.user_name
    WHERE lists.user_name NOT IN (SELECT user_name FROM recurring.nearest)
)
SELECT
    user_name,
    hops,
    (
        SELECT min(asker)
        FROM lists JOIN nearest AS nearer ON nearer.user_name = asker
        WHERE lists.user_name = nearest.user_name AND nearer.hops = nearest.hops - 1
    ) AS reached_from
FROM nearest
