SELECT DISTINCT * FROM offset_ledger
