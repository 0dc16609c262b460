-- The expected values of checks 3, 11 and 12 are the documented baseline.
WITH work_lines AS {loaded_lines},
dim_product AS {upsert_dim_product}, dim_country AS {upsert_dim_country}, dim_date AS {upsert_dim_date},
fact_sales AS {upsert_fact},
counts AS {load_counts},
dimension_keys AS {dimension_key_check},
checks (check_no, check_name, expected, obtained) AS (VALUES
    (1, 'Source lines that were not staged', 0::BIGINT, (SELECT rows_source - rows_staged FROM counts)),
    (2, 'Staged lines neither valid nor rejected', 0, (SELECT bad_lines FROM counts)),
    (3, 'Lines rejected as duplicates', 5268, (SELECT duplicates_removed FROM counts)),
    (4, 'Repeated checksums beyond those duplicates', 0, (SELECT difference FROM {hash_duplicate_check})),
    (5, 'Natural keys repeated in the fact', 0,
        (SELECT repeated_keys FROM {natural_key_check} WHERE table_name = 'fact_sales')),
    (6, 'Stock codes repeated among the products', 0,
        (SELECT repeated_keys FROM dimension_keys WHERE table_name = 'dim_product')),
    (7, 'Names repeated among the countries', 0,
        (SELECT repeated_keys FROM dimension_keys WHERE table_name = 'dim_country')),
    (8, 'Dates repeated in the calendar', 0, (SELECT repeated_keys FROM dimension_keys WHERE table_name = 'dim_date')),
    (9, 'Facts without a dimension row', 0, (SELECT without_any FROM {orphan_check} WHERE table_name = 'fact_sales')),
    (10, 'Facts that break a rule', 0, (SELECT any_rule FROM {fact_rule_check} WHERE table_name = 'fact_sales')),
    (11, 'Facts stored', 534129, (SELECT count(*) FROM fact_sales)),
    (12, 'Lines in the source', 541909, (SELECT rows_source FROM counts))
)
SELECT *, if(obtained = expected, 'OK', 'FALHOU') AS status FROM checks WHERE (SELECT status = 'SUCCESS' FROM counts)
