WITH timed AS (
    SELECT
        account_id,
        filled_at::DATE AS trade_date,
        loaded_at::DATE > trade_date AS is_next_day,
        (epoch_us(loaded_at) - epoch_us(filled_at)) / 1e6 AS delay,
        filled_at < max(filled_at) OVER (
            PARTITION BY account_id
            ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_overtaken
    FROM fills
    WHERE filled_at IS NOT NULL
)
SELECT
    trade_date,
    count(*) AS fill_count,
    count(*) FILTER (is_next_day) AS next_day_count,
    count(DISTINCT account_id) FILTER (is_next_day) AS next_day_accounts,
    count(*) FILTER (is_overtaken) AS overtaken_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM timed
GROUP BY ALL
