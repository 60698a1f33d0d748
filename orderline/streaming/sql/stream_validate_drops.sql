SELECT folder, drop_id, ok, message, n_drops FROM ($folder_verdicts)
