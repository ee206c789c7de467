WITH {reduced}
SELECT query_id, run_id, batch_id, num_input_rows, mt.cnt AS cnt,
       num_input_rows - mt.cnt AS difference
FROM measured WHERE mt IS NOT NULL AND mt.cnt <> num_input_rows
