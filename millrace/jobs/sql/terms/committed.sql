SELECT * FROM folder_rows WHERE is_complete
