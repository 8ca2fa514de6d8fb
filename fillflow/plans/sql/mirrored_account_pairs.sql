WITH marks AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS marks
    FROM (
        SELECT DISTINCT account_id, date_trunc('second', filled_at) AS moment, contract, side, price
        FROM ${drop_null_keys}
    )
)
SELECT
    a.account_id AS account_a,
    b.account_id AS account_b,
    count(*) AS shared_marks,
    a.marks AS marks_a,
    b.marks AS marks_b,
    count(DISTINCT moment::DATE) AS shared_days,
    count(*) / (a.marks + b.marks - count(*)) AS similarity
FROM marks a
JOIN marks b USING (moment, contract, side, price)
WHERE a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.marks, b.marks
HAVING count(*) >= 5 AND 3 * count(*) >= a.marks + b.marks - count(*)
