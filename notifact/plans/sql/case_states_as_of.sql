WITH known AS (
    SELECT * FROM $state_periods
    WHERE valid_from < TIMESTAMPTZ '2022-01-01 00:00:00+00'
    QUALIFY period_number = max(period_number) OVER (PARTITION BY record_id)
)
SELECT classificacao, evolucao, count(*) AS records, count(valid_to) AS changed_later FROM known GROUP BY ALL
