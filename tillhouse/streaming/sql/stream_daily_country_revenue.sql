WITH grained AS (SELECT struct_pack(calendar_date := invoice_date::DATE, country) AS grain, * FROM {build_work_table})
SELECT unnest(grain), fact_rows AS line_count, gross_revenue, cancelled_value, net_revenue FROM {sales_measures}
