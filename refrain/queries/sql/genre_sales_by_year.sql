WITH cells AS (
    SELECT genre, year_of_pub, sum(num_of_sales)::BIGINT AS total_sales
    FROM albums
    WHERE year_of_pub IS NOT NULL AND num_of_sales IS NOT NULL
    GROUP BY genre, year_of_pub
)
SELECT
    this.genre,
    this.year_of_pub,
    this.total_sales,
    this.total_sales / nullif(sum(this.total_sales) OVER (PARTITION BY this.year_of_pub), 0) AS year_share,
    this.total_sales - earlier.total_sales AS sales_change
FROM cells AS this
LEFT JOIN cells AS earlier
    ON this.genre IS NOT DISTINCT FROM earlier.genre AND this.year_of_pub::BIGINT - 1 = earlier.year_of_pub
