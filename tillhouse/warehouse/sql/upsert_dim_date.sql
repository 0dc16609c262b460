-- The two lists are the Portuguese names of the months from January and of the weekdays from Monday.
WITH days AS (
    SELECT DISTINCT invoice_date::DATE AS calendar_date, day(invoice_date)::SMALLINT AS day_no,
           month(invoice_date)::SMALLINT AS month_no,
           ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month(invoice_date)] AS month_name,
           quarter(invoice_date)::SMALLINT AS quarter_no, year(invoice_date)::SMALLINT AS year_no,
           ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
            'Domingo'][isodow(invoice_date)] AS weekday_name
    FROM work_lines
), changed AS (
    SELECT * FROM days EXCEPT SELECT * EXCLUDE (date_sk, created_at, updated_at) FROM dim_date
)
SELECT * FROM dim_date ANTI JOIN changed USING (calendar_date)
UNION ALL
SELECT coalesce(date_sk, (SELECT coalesce(max(date_sk), 0) FROM dim_date)
                         + row_number() OVER (PARTITION BY date_sk IS NULL ORDER BY calendar_date)),
       changed.*, coalesce(created_at, TIMESTAMP '2025-03-01 03:00:00'), TIMESTAMP '2025-03-01 03:00:00'
FROM changed LEFT JOIN dim_date USING (calendar_date)
