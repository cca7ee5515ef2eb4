SELECT lower_ascii AS addr, count(DISTINCT mail_addr) AS variants, count(*) AS rows FROM (
  SELECT mail_addr, translate(regexp_replace(mail_addr, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
  FROM recipients WHERE active) GROUP BY lower_ascii
