-- Each listed entry with the first nine levels of its path, and its name if it lies directly beneath them.
SELECT *, string_split(file_path, '/') AS names, array_to_string(names[:9], '/') AS folder_path,
    if(len(names) = 10 AND NOT is_dir, names[10], '') AS file_name, ends_with(file_name, '_SUCCESS') AS is_marker,
    ends_with(file_name, '.avro') AND file_name[1] NOT IN ('.', '_') AS is_data
FROM archive_files
