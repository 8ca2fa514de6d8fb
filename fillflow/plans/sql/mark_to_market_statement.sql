WITH
used AS (
    SELECT
        *,
        date_trunc('month', filled_at)::DATE AS traded_in,
        if(side = 'Buy', volume, -volume) AS lots,
        price::DECIMAL(19, 8) * point_value AS lot_value
    FROM ${usable_fills}
    JOIN contract_specs USING (contract)
),
months AS (SELECT DISTINCT traded_in AS month_start FROM used),
marks AS (
    SELECT
        contract, month_start,
        bool_or(traded_in = month_start) AS has_market,
        arg_max(lot_value, (filled_at, price)) FILTER (traded_in < month_start) AS opening_mark,
        arg_max(lot_value, (filled_at, price)) AS closing_mark
    FROM used
    JOIN months ON traded_in <= month_start
    GROUP BY ALL
),
holdings AS (
    SELECT
        account_id, contract, month_start,
        bool_or(traded_in = month_start) AS has_traded,
        sum(if(traded_in < month_start, lots, 0))::BIGINT AS opening_lots,
        sum(lots)::BIGINT AS closing_lots,
        -sum(if(traded_in = month_start, lots * lot_value, 0)) AS cash,
        sum(if(traded_in = month_start, fees, 0)) AS paid_fees,
        sum(if(traded_in = month_start, pnl, 0)) AS pnl
    FROM used
    JOIN months ON traded_in <= month_start
    GROUP BY ALL
),
statements AS (
    SELECT
        account_id, month_start,
        coalesce(sum(opening_lots * opening_mark), 0) AS opening,
        sum(closing_lots * closing_mark) AS closing,
        sum(cash) AS cash,
        sum(paid_fees)::DECIMAL(28, 8) AS fees,
        sum(pnl)::DECIMAL(28, 8) AS reported_pnl
    FROM holdings
    JOIN marks USING (contract, month_start)
    GROUP BY account_id, month_start
    HAVING bool_or(has_traded OR has_market AND opening_lots <> 0)
)
SELECT
    account_id, month_start,
    opening::DOUBLE AS opening_value,
    closing::DOUBLE AS closing_value,
    cash::DOUBLE AS cash_flow,
    fees, reported_pnl,
    (closing - opening + cash - fees)::DOUBLE AS net_gain
FROM statements
