WITH sheet_rows AS {workbook_text}
SELECT * FROM {stage_sheet}
