WITH lines AS (
    SELECT account_id, date_trunc('month', transaction_date)::DATE AS statement_month,
        transaction_id, transaction_date, transaction_type, amount
    FROM bank_transactions
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT *,
    sum(if(transaction_type = 'Credit', amount, -amount)) OVER so_far AS running_balance,
    sum(if(transaction_type = 'Deposit', amount, -amount)) OVER so_far AS running_deposit_balance
FROM lines
WINDOW so_far AS (
    PARTITION BY account_id, statement_month ORDER BY transaction_date, transaction_id
)
