WITH pairs (genre, critic_a, critic_b, a, b) AS (
    SELECT genre, 'rolling_stone', 'mtv', rolling_stone_critic, mtv_critic FROM albums
    UNION ALL
    SELECT genre, 'rolling_stone', 'music_maniac', rolling_stone_critic, music_maniac_critic FROM albums
    UNION ALL
    SELECT genre, 'mtv', 'music_maniac', mtv_critic, music_maniac_critic FROM albums
)
SELECT
    genre,
    critic_a,
    critic_b,
    count(*) AS n_albums,
    count(*) FILTER (a = b) AS n_equal,
    avg(a) AS mean_a,
    avg(b) AS mean_b,
    avg(abs(a - b)) AS mean_gap,
    CASE
        WHEN min(a) = max(a) OR min(b) = max(b) THEN NULL
        WHEN abs(corr(a, b)) <= 1e-9 THEN 0
        ELSE corr(a, b)
    END AS correlation
FROM pairs
WHERE isfinite(a) AND isfinite(b)
GROUP BY genre, critic_a, critic_b
