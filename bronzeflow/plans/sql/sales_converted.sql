SELECT r.*,
  n.InvoiceNo AS c_InvoiceNo, n.StockCode AS c_StockCode, n.Description AS c_Description, n.Country AS c_Country,
  CASE WHEN regexp_full_match(n.Quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(trunc(CAST(n.Quantity AS DECIMAL(38,18))) AS BIGINT) END AS c_Quantity,
  CASE WHEN regexp_full_match(n.UnitPrice, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(n.UnitPrice AS DOUBLE) END AS c_UnitPrice,
  CASE WHEN regexp_full_match(n.CustomerID, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(trunc(CAST(n.CustomerID AS DECIMAL(38,18))) AS BIGINT) END AS c_CustomerID,
  CASE WHEN regexp_full_match(n.InvoiceDate, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')
       THEN CAST(try_strptime(printf('%04d-%02d-%02d %02d:%02d',
              CAST(regexp_extract(n.InvoiceDate, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)$', 3) AS INT),
              CAST(regexp_extract(n.InvoiceDate, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)$', 2) AS INT),
              CAST(regexp_extract(n.InvoiceDate, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)$', 1) AS INT),
              CAST(regexp_extract(n.InvoiceDate, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)$', 4) AS INT),
              CAST(regexp_extract(n.InvoiceDate, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)$', 5) AS INT)),
            '%Y-%m-%d %H:%M') AS TIMESTAMP) END AS c_InvoiceDate,
  n.Quantity AS n_Quantity, n.UnitPrice AS n_UnitPrice, n.CustomerID AS n_CustomerID, n.InvoiceDate AS n_InvoiceDate
FROM retail_records r,
LATERAL (SELECT
  CASE WHEN r.InvoiceNo IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.InvoiceNo END AS InvoiceNo,
  CASE WHEN r.StockCode IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.StockCode END AS StockCode,
  CASE WHEN r.Description IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.Description END AS Description,
  CASE WHEN r.Quantity IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.Quantity END AS Quantity,
  CASE WHEN r.InvoiceDate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.InvoiceDate END AS InvoiceDate,
  CASE WHEN r.UnitPrice IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.UnitPrice END AS UnitPrice,
  CASE WHEN r.CustomerID IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.CustomerID END AS CustomerID,
  CASE WHEN r.Country IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.Country END AS Country
) n
