SELECT drop_id, folder, ok, message FROM ($drop_verdicts)
