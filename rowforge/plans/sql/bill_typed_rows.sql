WITH m AS (
  SELECT row_key, family, qualifier, max(version) AS version FROM bill_cells GROUP BY row_key, family, qualifier
),
state AS (
  SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
  FROM bill_cells c JOIN m ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier AND c.version = m.version
  GROUP BY c.row_key, c.family, c.qualifier, c.version
),
wide AS (
  SELECT row_key,
    max(CASE WHEN qualifier = 'NAME' THEN decode(value) END) AS name,
    max(CASE WHEN qualifier = 'ADDRESS' THEN decode(value) END) AS address,
    max(CASE WHEN qualifier = 'SEX' THEN decode(value) END) AS sex,
    max(CASE WHEN qualifier = 'PAY_DATE' THEN decode(value) END) AS pay_date,
    max(CASE WHEN qualifier = 'NUM_CURRENT' THEN decode(value) END) AS num_current,
    max(CASE WHEN qualifier = 'NUM_PREVIOUS' THEN decode(value) END) AS num_previous,
    max(CASE WHEN qualifier = 'NUM_USAGE' THEN decode(value) END) AS num_usage,
    max(CASE WHEN qualifier = 'TOTAL_MONEY' THEN decode(value) END) AS total_money,
    max(CASE WHEN qualifier = 'RECORD_DATE' THEN decode(value) END) AS record_date,
    max(CASE WHEN qualifier = 'LATEST_DATE' THEN decode(value) END) AS latest_date,
    max(CASE WHEN qualifier = 'REMARK' THEN decode(value) END) AS remark
  FROM state WHERE family = 'C1' GROUP BY row_key
)
SELECT row_key, name, address, sex, pay_date, CASE WHEN regexp_full_match(num_current, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(num_current AS DOUBLE) END AS num_current, CASE WHEN regexp_full_match(num_previous, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(num_previous AS DOUBLE) END AS num_previous, CASE WHEN regexp_full_match(num_usage, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(num_usage AS DOUBLE) END AS num_usage, CASE WHEN regexp_full_match(total_money, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(total_money AS DOUBLE) END AS total_money, record_date, latest_date FROM wide
