SELECT path, path IN (SELECT path FROM fs_files) AS found FROM (SELECT DISTINCT path FROM path_manifest WHERE kind = 'file')
