SELECT * FROM ($current_versions)
