WITH outcomes AS (
    SELECT
        run_date,
        status,
        count(*) AS replies,
        count(*) FILTER (coalesce(body, '') = '') AS empty_bodies,
        list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL)) AS times
    FROM api_replies
    GROUP BY ALL
)
SELECT
    run_date, status, replies,
    100 * replies / sum(replies) OVER (PARTITION BY run_date) AS run_pct,
    empty_bodies,
    times[(len(times) + 1) // 2] AS median_ms,
    times[(95 * len(times) + 99) // 100] AS p95_ms,
    times[-1] AS max_ms
FROM outcomes
