SELECT txn_date,
       CAST(CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(txn_date, '%Y-%m-%d') END AS DATE) AS txn_day
FROM (SELECT DISTINCT txn_date FROM file_drop)
