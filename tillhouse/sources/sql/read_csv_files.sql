WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM source_files
    WHERE content IS NOT NULL
), headed AS (
    SELECT *, lines[1] = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country' AS accepted
    FROM split
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_seq, unnest(lines) AS line FROM headed WHERE accepted
), fielded AS (
    SELECT file_id, line_seq,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){8}')
                THEN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) END AS fields
    FROM numbered
    WHERE line_seq > 1 AND regexp_matches(line, '[^\x00-\x20]')
), cleaned AS (
    SELECT file_id, line_seq,
           [nullif(regexp_replace(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f),
                                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') FOR f IN fields] AS cells
    FROM fielded
)
SELECT file_id, line_seq, if(cells IS NULL, 'MALFORMED', 'OK') AS status,
       cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description, cells[4] AS quantity,
       cells[5] AS invoice_date, cells[6] AS unit_price, cells[7] AS customer_id, cells[8] AS country
FROM cleaned
WHERE cells IS NULL OR list_count(cells) > 0
UNION ALL BY NAME
SELECT file_id, 1 AS line_seq, 'BAD_HEADER' AS status FROM headed WHERE NOT accepted
